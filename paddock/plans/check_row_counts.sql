-- Each warehouse table's rows against its source's rows.
, counts AS (
  SELECT 'dim_driver' AS subject, (SELECT count(*) FROM drivers) AS expected, (SELECT count(*) FROM dim_driver) AS actual
  UNION ALL SELECT 'dim_team', (SELECT count(*) FROM constructors), (SELECT count(*) FROM dim_team)
  UNION ALL SELECT 'dim_circuit', (SELECT count(*) FROM circuits), (SELECT count(*) FROM dim_circuit)
  UNION ALL SELECT 'dim_race', (SELECT count(*) FROM races), (SELECT count(*) FROM dim_race)
  UNION ALL SELECT 'dim_status', (SELECT count(*) FROM finish_status), (SELECT count(*) FROM dim_status)
  UNION ALL SELECT 'fact_result', (SELECT count(*) FROM results), (SELECT count(*) FROM fact_result)
)
SELECT 'row_count' AS "check", subject, expected, actual, expected = actual AS passed FROM counts
