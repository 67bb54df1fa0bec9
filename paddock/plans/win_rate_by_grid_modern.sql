-- Win share of the first ten grid slots since 1994 (at least 30 entries).
, p AS (
  SELECT f.grid, f.finish FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk
  JOIN dim_circuit c ON f.circuit_sk = c.circuit_sk JOIN dim_race dr ON f.race_sk = dr.race_sk
  WHERE f.stops > 0 AND f.grid > 0 AND f.season >= 1994 AND f.grid <= 10
)
SELECT grid, count(*) AS entries,
       round_even(100.0 * count(*) FILTER (finish = 1) / count(*), 1) AS pct_win
FROM p GROUP BY grid HAVING count(*) >= 30
