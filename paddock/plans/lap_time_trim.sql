-- Lap seconds trimmed to the 1st..99th percentile range (inclusive).
WITH v AS (SELECT milliseconds / 1000.0 AS s FROM lap_times WHERE milliseconds IS NOT NULL),
p AS (SELECT quantile_cont(s, 0.01) AS lo, quantile_cont(s, 0.99) AS hi FROM v)
SELECT count(*) AS total, CAST(p.lo AS DOUBLE) AS p_lo, CAST(p.hi AS DOUBLE) AS p_hi,
       count(*) FILTER (WHERE s >= p.lo AND s <= p.hi) AS kept,
       count(*) FILTER (WHERE s < p.lo) AS below, count(*) FILTER (WHERE s > p.hi) AS above
FROM v, p GROUP BY p.lo, p.hi
