-- Points, wins and podiums per team in 2023 for teams with at least 0 points.
, season_rows AS (SELECT team_sk, points, finish FROM fact_result WHERE season = 2023),
per_team AS (
  SELECT t.team_name AS team, CAST(sum(s.points) AS DECIMAL(15,2)) AS points,
         count(*) FILTER (WHERE s.finish = 1) AS wins, count(*) FILTER (WHERE s.finish <= 3) AS podiums
  FROM season_rows s JOIN dim_team t ON s.team_sk = t.team_sk GROUP BY t.team_name
)
SELECT team, points, wins, podiums FROM per_team WHERE points >= 0
