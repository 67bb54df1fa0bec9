-- Pit-lane starts and rows without a final order.
SELECT count(*) AS rows, count(*) FILTER (WHERE grid = 0) AS grid_zero,
       100.0 * count(*) FILTER (WHERE grid = 0) / count(*) AS pct_grid_zero,
       count(*) FILTER (WHERE positionOrder IS NULL) AS no_finish,
       100.0 * count(*) FILTER (WHERE positionOrder IS NULL) / count(*) AS pct_no_finish
FROM results
