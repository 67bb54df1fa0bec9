-- Pit-stop rows per season.
SELECT r.year, count(*) AS stop_rows
FROM pit_stops p JOIN races r ON p.raceId = r.raceId
WHERE r.year IS NOT NULL GROUP BY r.year
