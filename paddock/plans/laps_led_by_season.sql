-- Per (season, driver): led laps, races led, share of the season's led laps, longest run within a race.
, led AS (
  SELECT DISTINCT l.raceId, l.driverId, l.lap, r.season
  FROM lap_times l JOIN (SELECT DISTINCT race_id, season FROM dim_race) r ON l.raceId = r.race_id
  WHERE l.position = 1
), starts AS (
  SELECT *, CASE WHEN lag(lap) OVER race = lap - 1 THEN 0 ELSE 1 END AS new_run
  FROM led WINDOW race AS (PARTITION BY raceId, driverId ORDER BY lap)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS run FROM starts
), longest AS (
  SELECT season, driverId, max(n) AS longest_run
  FROM (SELECT season, raceId, driverId, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL
), s AS (
  SELECT season, driverId, count(*) AS laps_led, count(DISTINCT raceId) AS races_led FROM led GROUP BY ALL
), t AS (
  SELECT season, count(*) AS total FROM led GROUP BY season
)
SELECT s.season, s.driverId AS driver_id, d.driver_name AS driver, s.laps_led, s.races_led,
       CAST(((2 * 1000 * s.laps_led + t.total) // (2 * t.total)) / 10.0 AS DECIMAL(4,1)) AS pct_led, l.longest_run
FROM s JOIN t ON s.season IS NOT DISTINCT FROM t.season
JOIN longest l ON s.season IS NOT DISTINCT FROM l.season AND s.driverId = l.driverId
LEFT JOIN (SELECT DISTINCT driver_id, driver_name FROM dim_driver) d ON s.driverId = d.driver_id
