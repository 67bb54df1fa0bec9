-- Team summary of every season with points rank within the season.
, g AS (
  SELECT f.season, t.team_name AS team, t.team_era, count(*) AS entries, CAST(sum(f.points) AS DECIMAL(15,2)) AS points,
         count(*) FILTER (WHERE f.finish = 1) AS wins, count(*) FILTER (WHERE f.finish <= 3) AS podiums,
         sum(f.finish) AS fs, count(f.finish) AS fn, count(*) FILTER (WHERE f.is_dnf) AS dnfs
  FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk
  GROUP BY f.season, t.team_name, t.team_era
)
SELECT season, team, team_era, entries, points, wins, podiums,
       CAST(((2 * fs * 10 + fn) // (2 * fn)) / 10.0 AS DECIMAL(4,1)) AS avg_finish, dnfs,
       CAST(((2 * 100 * dnfs * 10 + entries) // (2 * entries)) / 10.0 AS DECIMAL(4,1)) AS pct_dnf,
       CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS rank
FROM g
