-- (race, driver) pairs delivered more than once, with the rows each load keeps.
SELECT raceId, driverId, count(*) AS rows, count(DISTINCT resultId) AS distinct_ids,
       min(resultId) AS kept_result_id, max(resultId) AS last_result_id, count(*) - 1 AS removed
FROM results GROUP BY raceId, driverId HAVING count(*) > 1
