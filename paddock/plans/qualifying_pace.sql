-- Per (race, driver): best qualifying lap in seconds, the pole lap, and the gap.
WITH q AS (
  SELECT raceId, driverId, position,
         least(
           CASE WHEN regexp_full_match(q1, '(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)')
                THEN CAST(coalesce(TRY_CAST(nullif(regexp_extract(q1, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 1), '') AS INTEGER), 0) * 60
                          + CAST(regexp_extract(q1, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 2) AS DECIMAL(10,3)) AS DECIMAL(10,3)) END,
           CASE WHEN regexp_full_match(q2, '(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)')
                THEN CAST(coalesce(TRY_CAST(nullif(regexp_extract(q2, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 1), '') AS INTEGER), 0) * 60
                          + CAST(regexp_extract(q2, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 2) AS DECIMAL(10,3)) AS DECIMAL(10,3)) END,
           CASE WHEN regexp_full_match(q3, '(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)')
                THEN CAST(coalesce(TRY_CAST(nullif(regexp_extract(q3, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 1), '') AS INTEGER), 0) * 60
                          + CAST(regexp_extract(q3, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', 2) AS DECIMAL(10,3)) AS DECIMAL(10,3)) END
         ) AS lap
  FROM qualifying
), best AS (
  SELECT raceId, driverId, min(lap) AS best_seconds, min(position) AS position
  FROM q WHERE lap IS NOT NULL GROUP BY raceId, driverId
), pole AS (SELECT raceId, min(best_seconds) AS pole_seconds FROM best GROUP BY raceId)
SELECT b.raceId, b.driverId, b.position, b.best_seconds, p.pole_seconds,
       CAST(b.best_seconds - p.pole_seconds AS DECIMAL(10,3)) AS gap_seconds
FROM best b JOIN pole p ON b.raceId = p.raceId
