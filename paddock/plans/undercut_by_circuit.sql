-- Stops made up to five laps before the car directly ahead stops, and whether they won its place.
WITH laps AS (SELECT raceId, driverId, lap, min(position) AS position FROM lap_times GROUP BY ALL),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
attempts AS (
  SELECT a.raceId, ea.position < eb.position AS won
  FROM stops a
  JOIN laps pa ON pa.raceId = a.raceId AND pa.driverId = a.driverId AND pa.lap = a.lap - 1
  JOIN laps pb ON pb.raceId = a.raceId AND pb.lap = a.lap - 1 AND pb.position = pa.position - 1
  JOIN stops b ON b.raceId = a.raceId AND b.driverId = pb.driverId AND b.lap > a.lap AND b.lap <= a.lap + 5
  JOIN laps ea ON ea.raceId = a.raceId AND ea.driverId = a.driverId AND ea.lap = b.lap + 1
  JOIN laps eb ON eb.raceId = a.raceId AND eb.driverId = b.driverId AND eb.lap = b.lap + 1
  WHERE (SELECT count(*) FROM stops s WHERE s.raceId = a.raceId AND s.driverId = a.driverId AND s.lap BETWEEN a.lap AND b.lap + 1) = 1
    AND (SELECT count(*) FROM stops s WHERE s.raceId = b.raceId AND s.driverId = b.driverId AND s.lap BETWEEN a.lap AND b.lap + 1) = 1
)
SELECT r.circuitId AS circuit_id, any_value(c.name) AS circuit, count(*) AS attempts, count(*) FILTER (won) AS successes,
       ((2000 * count(*) FILTER (won) + count(*)) // (2 * count(*))) / 10.0 AS pct_success
FROM attempts a JOIN races r USING (raceId) LEFT JOIN circuits c USING (circuitId) GROUP BY r.circuitId
