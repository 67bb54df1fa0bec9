-- One lap row per (race, driver, lap).
SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times
