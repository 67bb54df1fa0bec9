-- Rows of each source that a load may take, repeat an accepted key, or point to nothing accepted.
WITH ra AS (SELECT * FROM races WHERE circuitId IN (SELECT circuitId FROM circuits)),
judged AS (
  SELECT 'circuits' AS source, circuitId AS a, NULL AS b, NULL AS c, 0 AS o, true AS ok FROM circuits
  UNION ALL SELECT 'finish_status', statusId, NULL, NULL, 0, true FROM finish_status
  UNION ALL SELECT 'drivers', driverId, NULL, NULL, 0, true FROM drivers
  UNION ALL SELECT 'constructors', constructorId, NULL, NULL, 0, true FROM constructors
  UNION ALL SELECT 'races', raceId, NULL, NULL, 0, circuitId IN (SELECT circuitId FROM circuits) FROM races
  UNION ALL SELECT 'results', raceId, driverId, NULL, resultId, raceId IN (SELECT raceId FROM ra) AND driverId IN (SELECT driverId FROM drivers)
    AND constructorId IN (SELECT constructorId FROM constructors) AND statusId IN (SELECT statusId FROM finish_status) FROM results
  UNION ALL SELECT 'sprint_results', raceId, driverId, NULL, resultId, raceId IN (SELECT raceId FROM ra) AND driverId IN (SELECT driverId FROM drivers)
    AND constructorId IN (SELECT constructorId FROM constructors) AND statusId IN (SELECT statusId FROM finish_status) FROM sprint_results
  UNION ALL SELECT 'pit_stops', raceId, driverId, stop, 0, raceId IN (SELECT raceId FROM ra) AND driverId IN (SELECT driverId FROM drivers) FROM pit_stops
  UNION ALL SELECT 'lap_times', raceId, driverId, lap, 0, raceId IN (SELECT raceId FROM ra) AND driverId IN (SELECT driverId FROM drivers) FROM lap_times
  UNION ALL SELECT 'qualifying', qualifyId, NULL, NULL, 0, raceId IN (SELECT raceId FROM ra) AND driverId IN (SELECT driverId FROM drivers)
    AND constructorId IN (SELECT constructorId FROM constructors) FROM qualifying
  UNION ALL SELECT 'constructor_results', constructorResultsId, NULL, NULL, 0, raceId IN (SELECT raceId FROM ra)
    AND constructorId IN (SELECT constructorId FROM constructors) FROM constructor_results
),
placed AS (SELECT *, row_number() OVER (PARTITION BY source, coalesce(ok, false), a, b, c ORDER BY o) AS place FROM judged)
SELECT source, count(*) AS rows, count(*) FILTER (NOT coalesce(ok, false)) AS unresolved, count(*) FILTER (ok AND place > 1) AS repeated,
       count(*) FILTER (ok AND place = 1) AS accepted
FROM placed GROUP BY source
