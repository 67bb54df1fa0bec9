-- Pit-stop rows per distinct (race, driver) of the results, zero when none.
SELECT e.raceId, e.driverId, coalesce(p.n, 0) AS stops
FROM (SELECT DISTINCT raceId, driverId FROM results) e
LEFT JOIN (SELECT raceId, driverId, count(*) AS n FROM pit_stops GROUP BY raceId, driverId) p
  ON e.raceId = p.raceId AND e.driverId = p.driverId
