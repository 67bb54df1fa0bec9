-- Per (race, driver): timed laps, laps inside the 1st..99th percentile range, their exact mean and range.
, laps AS (
  SELECT raceId, driverId, lap, min(milliseconds) AS milliseconds FROM lap_times GROUP BY ALL
), bounds AS (
  SELECT quantile_cont(milliseconds / 1000.0, 0.01) AS lo, quantile_cont(milliseconds / 1000.0, 0.99) AS hi
  FROM laps WHERE milliseconds IS NOT NULL
), tagged AS (
  SELECT l.raceId, l.driverId, l.milliseconds,
         l.milliseconds IS NOT NULL AND l.milliseconds / 1000.0 >= b.lo AND l.milliseconds / 1000.0 <= b.hi AS inside
  FROM laps l, bounds b
), per_entry AS (
  SELECT raceId, driverId, count(milliseconds) AS timed_laps, count(*) FILTER (WHERE inside) AS trimmed_laps,
         sum(milliseconds) FILTER (WHERE inside) AS s, min(milliseconds) FILTER (WHERE inside) AS mn,
         max(milliseconds) FILTER (WHERE inside) AS mx
  FROM tagged GROUP BY raceId, driverId
)
SELECT p.raceId, p.driverId, p.timed_laps, p.trimmed_laps,
       CAST(((2 * p.s + p.trimmed_laps) // (2 * p.trimmed_laps)) / 1000.0 AS DECIMAL(12,3)) AS mean_seconds,
       CAST((p.mx - p.mn) / 1000.0 AS DECIMAL(12,3)) AS range_seconds,
       f.finish, f.gain
FROM per_entry p
LEFT JOIN dim_driver d ON p.driverId = d.driver_id
LEFT JOIN dim_race r ON p.raceId = r.race_id
LEFT JOIN fact_result f ON f.driver_sk = d.driver_sk AND f.race_sk = r.race_sk
