-- First season with pit-stop rows and the number of earlier seasons with races.
WITH f AS (SELECT min(year) AS first_year FROM races WHERE raceId IN (SELECT raceId FROM pit_stops))
SELECT CAST(first_year AS INTEGER) AS first_year,
       (SELECT count(DISTINCT year) FROM races WHERE year < f.first_year) AS years_before
FROM f
