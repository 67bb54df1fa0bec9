-- Box-plot figures of grid slots above zero.
WITH v AS (SELECT grid AS v FROM results WHERE grid > 0),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT (SELECT min(v) FROM v WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS wl,
             (SELECT max(v) FROM v WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS wh FROM q)
SELECT CAST(q.q1 AS DOUBLE) AS q1, CAST(q.med AS DOUBLE) AS median, CAST(q.q3 AS DOUBLE) AS q3,
       CAST(q.q3 - q.q1 AS DOUBLE) AS iqr, CAST(w.wl AS INTEGER) AS whisker_low, CAST(w.wh AS INTEGER) AS whisker_high,
       (SELECT count(*) FROM v WHERE v < w.wl OR v > w.wh) AS outliers,
       (SELECT max(v) FROM v) AS max_grid, (SELECT count(*) FROM v WHERE v > 26) AS above_26
FROM q, w
