-- Per (race, constructor): first-delivery result points against constructor-results points.
WITH first AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), r AS (
  SELECT raceId, constructorId, CAST(sum(coalesce(points, 0)) AS DECIMAL(10,2)) AS result_points
  FROM first GROUP BY raceId, constructorId
), c AS (
  SELECT raceId, constructorId, CAST(sum(points) AS DECIMAL(10,2)) AS constructor_points,
         bool_or(status = 'D') AS disq
  FROM constructor_results GROUP BY raceId, constructorId
)
SELECT raceId, constructorId, r.result_points, c.constructor_points,
       CAST(r.result_points - c.constructor_points AS DECIMAL(11,2)) AS difference,
       coalesce(c.disq, false) AS disqualified,
       coalesce(r.result_points = c.constructor_points, false) AS agrees
FROM r FULL JOIN c USING (raceId, constructorId)
