-- First stops by the tenth of the race in which they were made, per circuit.
, firsts AS (SELECT raceId, driverId, min(lap) AS first_lap FROM pit_stops GROUP BY raceId, driverId),
lengths AS (SELECT race_sk, max(laps) AS race_laps FROM fact_result GROUP BY race_sk),
entries AS (
  SELECT f.circuit_sk, f.gain, f.finish, p.first_lap,
         CASE WHEN l.race_laps = 0 THEN 10
              ELSE greatest(1, least(10, (10 * p.first_lap + l.race_laps - 1) // l.race_laps)) END AS "window"
  FROM fact_result f JOIN lengths l USING (race_sk) JOIN dim_race dr USING (race_sk) JOIN dim_driver d USING (driver_sk)
  JOIN firsts p ON p.raceId = dr.race_id AND p.driverId = d.driver_id
  WHERE f.season >= 1994 AND f.stops > 0 AND f.grid > 0
),
windows AS (
  SELECT circuit_sk, "window", count(*) AS entries, median(first_lap) AS median_lap,
         sum(gain) AS gain, count(gain) AS gains, sum(finish) AS finish, count(finish) AS finishes
  FROM entries GROUP BY circuit_sk, "window" HAVING count(*) >= 5
),
rounded AS (
  SELECT *, sign(gain) * ((200 * abs(gain) + gains) // (2 * gains)) / 100.0 AS avg_gain FROM windows
)
SELECT c.circuit_id, c.circuit_name AS circuit, CAST(r."window" AS INTEGER) AS "window", r.entries, r.median_lap, r.avg_gain,
       ((20 * r.finish + r.finishes) // (2 * r.finishes)) / 10.0 AS avg_finish,
       r.avg_gain = max(r.avg_gain) OVER (PARTITION BY c.circuit_id) AS best
FROM rounded r JOIN dim_circuit c USING (circuit_sk)
