-- Distinct drivers, teams, races and circuits in the fact; first and last calendar year.
, x AS (SELECT 1)
SELECT (SELECT count(DISTINCT driver_sk) FROM fact_result) AS drivers,
       (SELECT count(DISTINCT team_sk) FROM fact_result) AS teams,
       (SELECT count(DISTINCT race_sk) FROM fact_result) AS races,
       (SELECT count(DISTINCT circuit_sk) FROM fact_result) AS circuits,
       (SELECT min(year) FROM dim_race) AS first_year,
       (SELECT max(year) FROM dim_race) AS last_year
