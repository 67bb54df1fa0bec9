-- The 15 circuits with the lowest median winning grid.
, w AS (
  SELECT c.circuit_name AS circuit, c.country, f.grid
  FROM fact_result f JOIN dim_circuit c ON f.circuit_sk = c.circuit_sk
  WHERE f.finish = 1 AND f.grid > 0
), g AS (
  SELECT circuit, country, count(*) AS winners,
         quantile_cont(grid, 0.5) AS median_grid, quantile_cont(grid, 0.25) AS p25_grid,
         quantile_cont(grid, 0.75) AS p75_grid, count(*) FILTER (WHERE grid = 1) AS pole,
         CAST(min(grid) AS SMALLINT) AS best_grid, CAST(max(grid) AS SMALLINT) AS worst_grid
  FROM w GROUP BY circuit, country HAVING count(*) >= 5
)
SELECT circuit, country, winners, CAST(median_grid AS DOUBLE) AS median_grid, CAST(p25_grid AS DOUBLE) AS p25_grid,
       CAST(p75_grid AS DOUBLE) AS p75_grid,
       CAST(((2 * 100 * pole * 10 + winners) // (2 * winners)) / 10.0 AS DECIMAL(4,1)) AS pct_pole,
       best_grid, worst_grid
FROM g ORDER BY median_grid, circuit NULLS LAST, country NULLS LAST LIMIT 15
