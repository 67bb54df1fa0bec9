-- Raw results with null tokens as NULL and number texts as numbers.
SELECT resultId, raceId, driverId, constructorId,
       CASE WHEN regexp_full_match(number, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(number) AS INTEGER) END AS number,
       grid,
       CASE WHEN regexp_full_match(position, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(position) AS INTEGER) END AS position,
       CASE WHEN positionText IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE positionText END AS positionText,
       positionOrder, points, laps,
       CASE WHEN time IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE time END AS time,
       CASE WHEN milliseconds IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL
            ELSE CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,6))) AS BIGINT) END AS milliseconds,
       CASE WHEN fastestLapTime IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE fastestLapTime END AS fastestLapTime,
       statusId
FROM results
