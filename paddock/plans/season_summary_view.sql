-- Team summary of season 2023 without rank and retirement rate.
, g AS (
  SELECT t.team_name AS team, t.team_era, count(*) AS entries, CAST(sum(f.points) AS DECIMAL(15,2)) AS points,
         count(*) FILTER (WHERE f.finish = 1) AS wins, count(*) FILTER (WHERE f.finish <= 3) AS podiums,
         sum(f.finish) AS fs, count(f.finish) AS fn, count(*) FILTER (WHERE f.is_dnf) AS dnfs
  FROM fact_result f JOIN dim_team t ON f.team_sk = t.team_sk
  WHERE f.season = 2023
  GROUP BY t.team_name, t.team_era
)
SELECT team, team_era, entries, points, wins, podiums,
       CAST(((2 * fs * 10 + fn) // (2 * fn)) / 10.0 AS DECIMAL(4,1)) AS avg_finish, dnfs
FROM g
