-- Frequency of each positive points value.
SELECT points, count(*) AS rows FROM results WHERE points > 0 GROUP BY points
