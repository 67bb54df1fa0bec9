-- Entries with stops and a real grid slot since 1994.
, x AS (SELECT 1)
SELECT f.stops, f.grid, f.finish, f.gain, f.points, f.is_dnf, t.team_name AS team, c.circuit_name AS circuit,
       f.season, dr.race_era
FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk JOIN dim_circuit c ON f.circuit_sk = c.circuit_sk
JOIN dim_race dr ON f.race_sk = dr.race_sk
WHERE f.stops > 0 AND f.grid > 0 AND f.season >= 1994
