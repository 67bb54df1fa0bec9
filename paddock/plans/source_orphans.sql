-- Raw rows whose reference is NULL or points to no parent row.
WITH o AS (
  SELECT 'results.driverId' AS link, count(*) AS orphans FROM results WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
  UNION ALL SELECT 'results.constructorId', count(*) FROM results WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
  UNION ALL SELECT 'results.raceId', count(*) FROM results WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
  UNION ALL SELECT 'results.statusId', count(*) FROM results WHERE statusId IS NULL OR statusId NOT IN (SELECT statusId FROM finish_status WHERE statusId IS NOT NULL)
  UNION ALL SELECT 'races.circuitId', count(*) FROM races WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
)
SELECT link, orphans, orphans = 0 AS ok FROM o
