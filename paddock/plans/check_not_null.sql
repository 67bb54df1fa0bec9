-- NULLs in the fact's keys and points.
, o AS (
  SELECT 'driver_sk' AS subject, count(*) FILTER (WHERE driver_sk IS NULL) AS actual FROM fact_result
  UNION ALL SELECT 'team_sk', count(*) FILTER (WHERE team_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'circuit_sk', count(*) FILTER (WHERE circuit_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'race_sk', count(*) FILTER (WHERE race_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'status_sk', count(*) FILTER (WHERE status_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'points', count(*) FILTER (WHERE points IS NULL) FROM fact_result
)
SELECT 'not_null' AS "check", subject, CAST(0 AS BIGINT) AS expected, actual, actual = 0 AS passed FROM o
