-- Top three teams per team era by finish rate, then mean gain (entries with grid > 0).
, rows_ AS (
  SELECT t.team_name AS team, t.team_era, f.gain, f.is_dnf, f.finish, s.category
  FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk JOIN dim_status s ON f.status_sk = s.status_sk
  WHERE f.grid > 0
), g AS (
  SELECT team, team_era, count(*) AS entries, sum(gain) AS gs, count(gain) AS gn,
         count(*) FILTER (WHERE NOT is_dnf) AS fin, count(*) FILTER (WHERE category = 'Abandono mecanico') AS mech,
         count(*) FILTER (WHERE finish = 1) AS wins
  FROM rows_ GROUP BY team, team_era HAVING count(*) >= 20
), r AS (
  SELECT team, team_era, entries,
    CAST(sign(gs) * ((2 * abs(gs) * 100 + gn) // (2 * gn)) / 100.0 AS DECIMAL(6,2)) AS avg_gain,
    CAST(((2 * 100 * fin * 10 + entries) // (2 * entries)) / 10.0 AS DECIMAL(4,1)) AS pct_finished,
    CAST(((2 * 100 * mech * 10 + entries) // (2 * entries)) / 10.0 AS DECIMAL(4,1)) AS pct_mechanical,
    wins
  FROM g
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY team_era ORDER BY pct_finished DESC, avg_gain DESC) AS INTEGER) AS rank FROM r
)
SELECT team_era, rank, team, entries, avg_gain, pct_finished, pct_mechanical, wins
FROM ranked WHERE rank <= 3
