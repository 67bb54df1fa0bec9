-- Per (season, driver): grand prix and sprint points, their sum, and both ranks.
, sprint AS (
  SELECT r.season, s.driverId AS driver_id, 0 AS prix, coalesce(s.points, 0) AS sprint
  FROM (SELECT * FROM sprint_results
        QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1) s
  JOIN dim_race r ON s.raceId = r.race_id JOIN dim_driver d ON s.driverId = d.driver_id
), entries AS (
  SELECT f.season, d.driver_id, f.points AS prix, 0 AS sprint
  FROM fact_result f JOIN dim_driver d ON f.driver_sk = d.driver_sk
  UNION ALL SELECT * FROM sprint
), sums AS (
  SELECT season, driver_id, CAST(sum(prix) AS DECIMAL(15,2)) AS grand_prix_points,
         CAST(sum(sprint) AS DECIMAL(15,2)) AS sprint_points,
         CAST(sum(prix) + sum(sprint) AS DECIMAL(15,2)) AS total_points
  FROM entries GROUP BY ALL
)
SELECT s.season, s.driver_id, d.driver_name AS driver, grand_prix_points, sprint_points, total_points,
       rank() OVER (PARTITION BY s.season ORDER BY total_points DESC) AS rank,
       rank() OVER (PARTITION BY s.season ORDER BY grand_prix_points DESC) AS grand_prix_rank
FROM sums s JOIN dim_driver d ON s.driver_id = d.driver_id
