-- Win share of grid slots one to ten over all seasons.
SELECT grid, count(*) AS entries, 100.0 * count(*) FILTER (WHERE positionOrder = 1) / count(*) AS pct_win
FROM results WHERE grid BETWEEN 1 AND 10 AND positionOrder IS NOT NULL GROUP BY grid
