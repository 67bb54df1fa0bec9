-- The seventeen row-count, foreign-key and not-null checks and their summary.
, rc AS (
  SELECT 'row_count' AS "check", 'dim_driver' AS subject, (SELECT count(*) FROM drivers) AS expected, (SELECT count(*) FROM dim_driver) AS actual
  UNION ALL SELECT 'row_count', 'dim_team', (SELECT count(*) FROM constructors), (SELECT count(*) FROM dim_team)
  UNION ALL SELECT 'row_count', 'dim_circuit', (SELECT count(*) FROM circuits), (SELECT count(*) FROM dim_circuit)
  UNION ALL SELECT 'row_count', 'dim_race', (SELECT count(*) FROM races), (SELECT count(*) FROM dim_race)
  UNION ALL SELECT 'row_count', 'dim_status', (SELECT count(*) FROM finish_status), (SELECT count(*) FROM dim_status)
  UNION ALL SELECT 'row_count', 'fact_result', (SELECT count(*) FROM results), (SELECT count(*) FROM fact_result)
  UNION ALL SELECT 'foreign_key', 'driver_sk', 0, count(*) FROM fact_result WHERE driver_sk IS NULL OR driver_sk NOT IN (SELECT driver_sk FROM dim_driver)
  UNION ALL SELECT 'foreign_key', 'team_sk', 0, count(*) FROM fact_result WHERE team_sk IS NULL OR team_sk NOT IN (SELECT team_sk FROM dim_team)
  UNION ALL SELECT 'foreign_key', 'circuit_sk', 0, count(*) FROM fact_result WHERE circuit_sk IS NULL OR circuit_sk NOT IN (SELECT circuit_sk FROM dim_circuit)
  UNION ALL SELECT 'foreign_key', 'race_sk', 0, count(*) FROM fact_result WHERE race_sk IS NULL OR race_sk NOT IN (SELECT race_sk FROM dim_race)
  UNION ALL SELECT 'foreign_key', 'status_sk', 0, count(*) FROM fact_result WHERE status_sk IS NULL OR status_sk NOT IN (SELECT status_sk FROM dim_status)
  UNION ALL SELECT 'not_null', 'driver_sk', 0, count(*) FILTER (WHERE driver_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'not_null', 'team_sk', 0, count(*) FILTER (WHERE team_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'not_null', 'circuit_sk', 0, count(*) FILTER (WHERE circuit_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'not_null', 'race_sk', 0, count(*) FILTER (WHERE race_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'not_null', 'status_sk', 0, count(*) FILTER (WHERE status_sk IS NULL) FROM fact_result
  UNION ALL SELECT 'not_null', 'points', 0, count(*) FILTER (WHERE points IS NULL) FROM fact_result
), checks AS (SELECT "check", subject, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS passed FROM rc)
SELECT * FROM checks
UNION ALL SELECT 'all', 'warehouse', 0, count(*) FILTER (WHERE NOT passed), count(*) FILTER (WHERE NOT passed) = 0 FROM checks
