-- The result fact: first delivery per (driver, race) among rows with all keys resolved.
, x AS (SELECT 1)
SELECT driver_sk, team_sk, circuit_sk, race_sk, status_sk, grid, finish, points, laps, stops, total_ms,
       gain, is_dnf, season
FROM fact_result
