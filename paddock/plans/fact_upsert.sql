-- The result fact when every delivery is merged in resultId order: last delivery wins.
, last_delivery AS (
  SELECT * FROM resolved
  QUALIFY row_number() OVER (PARTITION BY driver_sk, race_sk ORDER BY resultId DESC) = 1
)
SELECT f.driver_sk, f.team_sk, f.circuit_sk, f.race_sk, f.status_sk, f.grid, f.finish, f.points, f.laps,
       CAST(coalesce(p.n, 0) AS SMALLINT) AS stops, f.total_ms, f.gain, f.is_dnf, f.season
FROM last_delivery f LEFT JOIN stop_counts p ON f.raceId = p.raceId AND f.driverId = p.driverId
