-- Driver and constructor dominance per era: each race weighs 100, shares are exact to 6 places.
, totals AS (SELECT race_sk, CAST(sum(points) * 100 AS HUGEINT) AS cents FROM fact_result GROUP BY race_sk),
shares AS (
  SELECT f.*, dr.race_era,
         CASE WHEN t.cents = 0 THEN 0 ELSE (2 * CAST(f.points * 100 AS HUGEINT) * 100000000 + t.cents) // (2 * t.cents) END AS millionths
  FROM fact_result f JOIN totals t USING (race_sk) JOIN dim_race dr USING (race_sk)
),
kinds AS (
  SELECT s.race_era, 'driver' AS kind, d.driver_id AS id, d.driver_name AS name, s.finish, s.points, s.millionths
  FROM shares s JOIN dim_driver d USING (driver_sk)
  UNION ALL
  SELECT s.race_era, 'constructor', t.team_id, t.team_name, s.finish, s.points, s.millionths
  FROM shares s JOIN dim_team t USING (team_sk)
),
sums AS (
  SELECT race_era, kind, id, any_value(name) AS name, count(*) AS entries, count(*) FILTER (finish = 1) AS wins,
         sum(points) AS points, sum(millionths) AS m
  FROM kinds GROUP BY race_era, kind, id
),
eras AS (SELECT *, sum(m) OVER (PARTITION BY race_era, kind) AS total FROM sums)
SELECT race_era, kind, id, name, entries, wins, CAST(points AS DECIMAL(15,2)) AS points, m / 1000000.0 AS normalised,
       CASE WHEN total > 0 THEN ((2 * m * 10000 + total) // (2 * total)) / 100.0 END AS era_pct,
       CAST(rank() OVER (PARTITION BY race_era, kind ORDER BY m DESC) AS INTEGER) AS rank
FROM eras
