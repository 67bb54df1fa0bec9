-- Raw result rows split into loaded, unresolved and repeated.
, x AS (SELECT 1)
SELECT (SELECT count(*) FROM results) AS raw_rows,
       (SELECT count(*) FROM fact_result) AS loaded,
       (SELECT count(*) FROM results) - (SELECT count(*) FROM resolved) AS unresolved,
       (SELECT count(*) FROM resolved) - (SELECT count(*) FROM fact_result) AS duplicates
