-- Pit-stop rows and last stop lap per (race, driver) of the pit-stop table.
SELECT raceId, driverId, count(*) AS stops, max(lap) AS last_lap FROM pit_stops GROUP BY raceId, driverId
