-- Top ten after the last round of every season.
, entries AS (
  SELECT f.season, dr.round, dr.race_id, d.driver_name AS driver, f.driver_sk, t.team_name AS team, f.points
  FROM fact_result f
  JOIN dim_driver d ON f.driver_sk = d.driver_sk
  JOIN dim_team t ON f.team_sk = t.team_sk
  JOIN dim_race dr ON f.race_sk = dr.race_sk
), running AS (
  SELECT *, CAST(sum(points) OVER (PARTITION BY season, driver ORDER BY round, race_id, driver_sk
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(15,2)) AS running_points
  FROM entries
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season, round ORDER BY running_points DESC) AS INTEGER) AS rank
  FROM running
), p AS (SELECT * FROM ranked WHERE rank <= 10),
last_round AS (SELECT season, max(round) AS round FROM p GROUP BY season),
last_rows AS (
  SELECT p.season, rank, driver, team, running_points,
         row_number() OVER (PARTITION BY p.season ORDER BY rank, driver, team) AS pos
  FROM p JOIN last_round l ON p.season = l.season AND p.round = l.round
)
SELECT season, rank, driver, team, running_points FROM last_rows WHERE pos <= 10
ORDER BY season, pos
