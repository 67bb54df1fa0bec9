-- Key values held by two or more rows.
, o AS (
  SELECT 'fact_result(driver_sk,race_sk)' AS subject, (SELECT count(*) FROM (SELECT driver_sk, race_sk FROM fact_result GROUP BY ALL HAVING count(*) > 1)) AS actual
  UNION ALL SELECT 'dim_driver(driver_id)', (SELECT count(*) FROM (SELECT driver_id FROM dim_driver GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_team(team_id)', (SELECT count(*) FROM (SELECT team_id FROM dim_team GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_circuit(circuit_id)', (SELECT count(*) FROM (SELECT circuit_id FROM dim_circuit GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_race(race_id)', (SELECT count(*) FROM (SELECT race_id FROM dim_race GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_status(status_id)', (SELECT count(*) FROM (SELECT status_id FROM dim_status GROUP BY ALL HAVING count(*) > 1))
)
SELECT 'unique' AS "check", subject, CAST(0 AS BIGINT) AS expected, actual, actual = 0 AS passed FROM o
