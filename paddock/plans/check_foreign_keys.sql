-- Fact rows whose surrogate key has no dimension row.
, o AS (
  SELECT 'driver_sk' AS subject, count(*) AS actual FROM fact_result WHERE driver_sk IS NULL OR driver_sk NOT IN (SELECT driver_sk FROM dim_driver)
  UNION ALL SELECT 'team_sk', count(*) FROM fact_result WHERE team_sk IS NULL OR team_sk NOT IN (SELECT team_sk FROM dim_team)
  UNION ALL SELECT 'circuit_sk', count(*) FROM fact_result WHERE circuit_sk IS NULL OR circuit_sk NOT IN (SELECT circuit_sk FROM dim_circuit)
  UNION ALL SELECT 'race_sk', count(*) FROM fact_result WHERE race_sk IS NULL OR race_sk NOT IN (SELECT race_sk FROM dim_race)
  UNION ALL SELECT 'status_sk', count(*) FROM fact_result WHERE status_sk IS NULL OR status_sk NOT IN (SELECT status_sk FROM dim_status)
)
SELECT 'foreign_key' AS "check", subject, CAST(0 AS BIGINT) AS expected, actual, actual = 0 AS passed FROM o
