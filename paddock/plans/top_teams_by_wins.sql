-- The ten constructor names with the most wins.
SELECT c.name AS team, count(*) AS wins
FROM results r JOIN constructors c ON r.constructorId = c.constructorId
WHERE r.positionOrder = 1 AND c.name IS NOT NULL
GROUP BY c.name ORDER BY wins DESC, team ASC LIMIT 10
