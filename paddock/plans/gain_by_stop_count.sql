-- Mean places gained by stop count (at most five stops, at least 50 entries).
, p AS (
  SELECT f.stops, f.gain, f.finish FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk
  JOIN dim_circuit c ON f.circuit_sk = c.circuit_sk JOIN dim_race dr ON f.race_sk = dr.race_sk
  WHERE f.stops > 0 AND f.grid > 0 AND f.season >= 1994 AND f.stops <= 5
)
SELECT stops, count(*) AS entries, round_even(avg(CAST(gain AS DOUBLE)), 1) AS avg_gain,
       avg(CAST(finish AS DOUBLE)) AS mean_finish
FROM p GROUP BY stops HAVING count(*) >= 50
