-- Hundred-bin histograms of lap seconds before and after trimming.
WITH v AS (SELECT milliseconds / 1000.0 AS s FROM lap_times WHERE milliseconds IS NOT NULL),
p AS (SELECT quantile_cont(s, 0.01) AS plo, quantile_cont(s, 0.99) AS phi FROM v),
staged AS (SELECT 'all' AS stage, s FROM v UNION ALL SELECT 'trimmed', s FROM v, p WHERE s >= p.plo AND s <= p.phi),
b AS (SELECT stage, CASE WHEN min(s) = max(s) THEN min(s) - 0.5 ELSE min(s) END AS lo,
             CASE WHEN min(s) = max(s) THEN max(s) + 0.5 ELSE max(s) END AS hi FROM staged GROUP BY stage),
w AS (SELECT stage, lo, (hi - lo) / 100.0 AS width FROM b),
c AS (SELECT st.stage, CAST(least(floor(round((st.s - w.lo) * 1000) * 100 / round(w.width * 100000)), 99) AS INTEGER) AS bin, count(*) AS n
      FROM staged st JOIN w ON st.stage = w.stage GROUP BY 1, 2)
SELECT w.stage, CAST(i.bin AS INTEGER) AS bin, w.lo + i.bin * w.width AS lower, w.lo + (i.bin + 1) * w.width AS upper,
       coalesce(c.n, 0) AS count
FROM w CROSS JOIN (SELECT range AS bin FROM range(100)) i LEFT JOIN c ON c.stage = w.stage AND c.bin = i.bin
