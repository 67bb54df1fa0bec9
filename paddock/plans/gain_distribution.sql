-- Places gained: extremes, median and fifty equal-width bin counts.
WITH v AS (SELECT CAST(grid - positionOrder AS DOUBLE) AS v FROM results WHERE grid > 0 AND positionOrder IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 50.0 AS width FROM b),
c AS (SELECT CAST(least(floor((v.v - w.lo) / w.width), 49) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1),
h AS (SELECT list(coalesce(c.n, 0) ORDER BY i.bin) AS bin_counts
      FROM (SELECT range AS bin FROM range(50)) i LEFT JOIN c ON c.bin = i.bin)
SELECT CAST(min(v) AS INTEGER) AS min_gain, CAST(max(v) AS INTEGER) AS max_gain,
       CAST(median(v) AS DOUBLE) AS median_gain, (SELECT bin_counts FROM h) AS bin_counts
FROM v
