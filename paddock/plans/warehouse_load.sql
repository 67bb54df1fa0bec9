-- Rows of each warehouse table after a load.
, x AS (SELECT 1)
SELECT 'dim_driver' AS table_name, (SELECT count(*) FROM dim_driver) AS rows
UNION ALL SELECT 'dim_team', (SELECT count(*) FROM dim_team)
UNION ALL SELECT 'dim_circuit', (SELECT count(*) FROM dim_circuit)
UNION ALL SELECT 'dim_race', (SELECT count(*) FROM dim_race)
UNION ALL SELECT 'dim_status', (SELECT count(*) FROM dim_status)
UNION ALL SELECT 'fact_result', (SELECT count(*) FROM fact_result)
