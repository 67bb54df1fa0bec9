-- Per season: stops, median and 90th percentile of stop seconds, share of stops over a minute.
WITH s AS (
  SELECT r.year, p.milliseconds / 1000.0 AS s
  FROM (SELECT raceId, driverId, stop, min(milliseconds) AS milliseconds FROM pit_stops GROUP BY ALL) p JOIN races r ON p.raceId = r.raceId
  WHERE p.milliseconds IS NOT NULL AND r.year IS NOT NULL
)
SELECT year, count(*) AS stops, quantile_cont(s, 0.5) AS median_seconds, quantile_cont(s, 0.9) AS p90_seconds,
       100.0 * count(*) FILTER (WHERE s > 60.0) / count(*) AS pct_long_stops
FROM s GROUP BY year
