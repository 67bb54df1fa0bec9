-- Share of results per race era whose status is not exactly Finished.
WITH r AS (
  SELECT CASE WHEN ra.year IS NULL THEN 'Desconocido' WHEN ra.year <= 1966 THEN 'Aspiracion natural 1950-66'
              WHEN ra.year <= 1976 THEN 'Era DFV 1967-76' WHEN ra.year <= 1988 THEN 'Era turbo 1977-88'
              WHEN ra.year <= 2005 THEN 'NA moderno 1989-2005' WHEN ra.year <= 2013 THEN 'Era V8 2006-13'
              ELSE 'Era hibrida 2014+' END AS race_era,
         res.statusId NOT IN (SELECT statusId FROM finish_status WHERE status = 'Finished') AS dnf
  FROM results res LEFT JOIN races ra ON res.raceId = ra.raceId
)
SELECT race_era, count(*) AS entries, count(*) FILTER (WHERE dnf) AS not_finished,
       100.0 * count(*) FILTER (WHERE dnf) / count(*) AS pct_not_finished
FROM r GROUP BY race_era
