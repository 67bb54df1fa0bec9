-- Results by stop strategy and race era since 1994, no grid filter.
, p AS (
  SELECT dr.race_era, f.finish, f.gain, f.is_dnf,
         CASE WHEN f.stops = 1 THEN '1 parada' WHEN f.stops = 2 THEN '2 paradas'
              WHEN f.stops = 3 THEN '3 paradas' WHEN f.stops >= 4 THEN '4+ paradas' ELSE 'Sin dato' END AS strategy
  FROM fact_result f JOIN dim_race dr ON f.race_sk = dr.race_sk
  WHERE f.stops > 0 AND f.finish IS NOT NULL AND f.season >= 1994
), g AS (
  SELECT race_era, strategy, count(*) AS total, sum(finish) AS fs, count(finish) AS fn,
         sum(gain) AS gs, count(gain) AS gn,
         count(*) FILTER (WHERE finish = 1) AS wins, count(*) FILTER (WHERE finish <= 3) AS pods,
         count(*) FILTER (WHERE is_dnf) AS dnfs
  FROM p WHERE strategy <> 'Sin dato' GROUP BY race_era, strategy HAVING count(*) >= 30
)
SELECT race_era, strategy, total,
       CAST(((2 * fs * 10 + fn) // (2 * fn)) / 10.0 AS DECIMAL(4,1)) AS avg_finish,
       CAST(sign(gs) * ((2 * abs(gs) * 10 + gn) // (2 * gn)) / 10.0 AS DECIMAL(4,1)) AS avg_gain,
       CAST(((2 * 100 * wins * 10 + total) // (2 * total)) / 10.0 AS DECIMAL(4,1)) AS pct_win,
       CAST(((2 * 100 * pods * 10 + total) // (2 * total)) / 10.0 AS DECIMAL(4,1)) AS pct_podium,
       CAST(((2 * 100 * dnfs * 10 + total) // (2 * total)) / 10.0 AS DECIMAL(4,1)) AS pct_dnf
FROM g
