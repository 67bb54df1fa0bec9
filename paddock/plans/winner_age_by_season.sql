-- Winner ages per race era and season, with the change of the rounded mean.
, w AS (
  SELECT dr.race_era, f.season,
         CAST(year(dr.race_date) - year(d.birth_date)
              - CASE WHEN month(dr.race_date) < month(d.birth_date)
                       OR (month(dr.race_date) = month(d.birth_date) AND day(dr.race_date) < day(d.birth_date))
                     THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM fact_result f JOIN dim_driver d ON f.driver_sk = d.driver_sk JOIN dim_race dr ON f.race_sk = dr.race_sk
  WHERE f.finish = 1 AND d.birth_date IS NOT NULL AND dr.race_date IS NOT NULL
), g AS (
  SELECT race_era, season, count(*) AS wins,
         CAST(sign(sum(age)) * ((2 * abs(sum(age)) * 10 + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(4,1)) AS avg_age,
         min(age) AS min_age, max(age) AS max_age, CAST(median(age) AS DOUBLE) AS median_age
  FROM w GROUP BY race_era, season
)
SELECT race_era, season, wins, avg_age, min_age, max_age, median_age,
       CAST(avg_age - lag(avg_age) OVER (ORDER BY season, race_era) AS DECIMAL(5,1)) AS change
FROM g
