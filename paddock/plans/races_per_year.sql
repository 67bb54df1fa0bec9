-- Races per season with the season's era.
SELECT year, count(*) AS races,
       CASE WHEN year <= 1966 THEN 'Aspiracion natural 1950-66' WHEN year <= 1976 THEN 'Era DFV 1967-76'
            WHEN year <= 1988 THEN 'Era turbo 1977-88' WHEN year <= 2005 THEN 'NA moderno 1989-2005'
            WHEN year <= 2013 THEN 'Era V8 2006-13' ELSE 'Era hibrida 2014+' END AS race_era
FROM races WHERE year IS NOT NULL GROUP BY year
