-- The round after which the drivers' title of each season was decided.
, entries AS (SELECT f.season, f.driver_sk, f.race_sk, f.points, dr.round FROM fact_result f JOIN dim_race dr USING (race_sk)),
rounds AS (SELECT DISTINCT season, round FROM entries),
drivers AS (SELECT DISTINCT season, driver_sk FROM entries),
most AS (SELECT season, round, race_sk, max(points) AS most FROM entries GROUP BY season, round, race_sk),
open_points AS (
  SELECT r.season, r.round, coalesce((SELECT sum(m.most) FROM most m WHERE m.season = r.season AND m.round > r.round), 0) AS open,
         count(*) OVER (PARTITION BY r.season) AS rounds,
         row_number() OVER (PARTITION BY r.season ORDER BY r.round DESC) - 1 AS rounds_left
  FROM rounds r
),
totals AS (
  SELECT r.season, r.round, d.driver_sk,
         coalesce((SELECT sum(e.points) FROM entries e WHERE e.season = r.season AND e.driver_sk = d.driver_sk AND e.round <= r.round), 0) AS total
  FROM rounds r JOIN drivers d USING (season)
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY total DESC) AS place,
         lead(total) OVER (PARTITION BY season, round ORDER BY total DESC) AS behind
  FROM totals
),
judged AS (
  SELECT p.*, o.rounds, o.rounds_left, p.behind IS NULL OR p.total > p.behind + o.open AS over
  FROM places p JOIN open_points o USING (season, round) WHERE p.place = 1
),
decided AS (SELECT season, min(round) AS round FROM judged WHERE over GROUP BY season)
SELECT e.season, CAST(e.rounds AS INTEGER) AS rounds, d.round AS decided_round, CAST(j.rounds_left AS INTEGER) AS rounds_left,
       dd.driver_id, dd.driver_name AS driver, CAST(e.total AS DECIMAL(15,2)) AS points, CAST(e.total - e.behind AS DECIMAL(15,2)) AS lead
FROM judged e LEFT JOIN decided d USING (season) LEFT JOIN judged j ON j.season = d.season AND j.round = d.round
LEFT JOIN dim_driver dd ON dd.driver_sk = j.driver_sk
WHERE e.rounds_left = 0
