-- Passes on the track: order changes between two laps on which neither car stopped.
WITH laps AS (SELECT raceId, driverId, lap, min(position) AS position FROM lap_times GROUP BY ALL),
blocked AS (SELECT raceId, driverId, lap FROM pit_stops UNION SELECT raceId, driverId, lap + 1 FROM pit_stops),
moves AS (
  SELECT n.raceId, n.driverId, n.lap, p.position AS before, n.position AS after
  FROM laps n JOIN laps p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
  ANTI JOIN blocked b ON b.raceId = n.raceId AND b.driverId = n.driverId AND b.lap = n.lap
),
passes AS (
  SELECT a.raceId, count(*) AS passes
  FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap AND a.before > b.before AND a.after < b.after GROUP BY a.raceId
),
counted AS (
  SELECT r.circuitId AS circuit_id, any_value(c.name) AS circuit, count(*) AS races, CAST(coalesce(sum(p.passes), 0) AS BIGINT) AS passes
  FROM races r LEFT JOIN circuits c USING (circuitId) LEFT JOIN passes p ON p.raceId = r.raceId
  WHERE r.raceId IN (SELECT raceId FROM lap_times) AND r.raceId IN (SELECT raceId FROM pit_stops) GROUP BY r.circuitId
),
rounded AS (SELECT *, ((20 * passes + races) // (2 * races)) / 10.0 AS per_race FROM counted)
SELECT *, CAST(rank() OVER (ORDER BY per_race DESC) AS INTEGER) AS rank FROM rounded
