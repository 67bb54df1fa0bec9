-- Thirty equal-width bins of grid slots above zero.
WITH v AS (SELECT CAST(grid AS DOUBLE) AS v FROM results WHERE grid > 0),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / 30.0 AS width FROM b WHERE lo IS NOT NULL),
c AS (SELECT CAST(least(floor((v.v - w.lo) * 30 / (w.hi - w.lo)), 29) AS INTEGER) AS bin, count(*) AS n
      FROM v, w GROUP BY 1)
SELECT CAST(i.bin AS INTEGER) AS bin, w.lo + i.bin * w.width AS lower, w.lo + (i.bin + 1) * w.width AS upper,
       coalesce(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(30)) i CROSS JOIN w LEFT JOIN c ON c.bin = i.bin
