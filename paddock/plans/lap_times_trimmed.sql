-- Lap rows whose seconds lie within the 1st..99th percentile range.
WITH p AS (SELECT quantile_cont(milliseconds / 1000.0, 0.01) AS lo, quantile_cont(milliseconds / 1000.0, 0.99) AS hi
           FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT l.raceId, l.driverId, l.lap, l.position, l.time, l.milliseconds
FROM lap_times l, p
WHERE l.milliseconds IS NOT NULL AND l.milliseconds / 1000.0 >= p.lo AND l.milliseconds / 1000.0 <= p.hi
