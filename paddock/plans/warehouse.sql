-- The five dimensions and the result fact, computed in plain SQL from the raw
-- source tables (as stored: text columns still hold null tokens). Each
-- query's SQL statement continues this WITH list.
WITH
drivers_t AS (
  SELECT driverId, driverRef,
         CASE WHEN regexp_full_match(number, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(number) AS INTEGER) END AS number,
         CASE WHEN code IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE code END AS code,
         CASE WHEN forename IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE forename END AS forename,
         CASE WHEN surname IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE surname END AS surname,
         CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS dob,
         CASE WHEN nationality IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE nationality END AS nationality
  FROM drivers
),
dim_driver AS (
  SELECT CAST(row_number() OVER (ORDER BY driverId) AS INTEGER) AS driver_sk,
         driverId AS driver_id, driverRef AS driver_ref, number, code,
         regexp_replace(coalesce(forename, '') || ' ' || coalesce(surname, ''), '^\s+|\s+$', '', 'g') AS driver_name,
         dob AS birth_date, nationality
  FROM drivers_t
),
races_t AS (
  SELECT raceId, year, round, circuitId, name,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS race_date
  FROM races
),
dim_race AS (
  SELECT CAST(row_number() OVER (ORDER BY raceId) AS INTEGER) AS race_sk,
         raceId AS race_id, race_date, CAST(year AS SMALLINT) AS year, name AS race_name,
         CAST(round AS SMALLINT) AS round, CAST(year AS SMALLINT) AS season,
         CASE WHEN year IS NULL THEN 'Desconocido'
              WHEN year <= 1966 THEN 'Aspiracion natural 1950-66'
              WHEN year <= 1976 THEN 'Era DFV 1967-76'
              WHEN year <= 1988 THEN 'Era turbo 1977-88'
              WHEN year <= 2005 THEN 'NA moderno 1989-2005'
              WHEN year <= 2013 THEN 'Era V8 2006-13'
              ELSE 'Era hibrida 2014+' END AS race_era
  FROM races_t
),
team_years AS (
  SELECT cr.constructorId, median(ra.year) AS median_year, count(*) AS n_rows
  FROM constructor_results cr LEFT JOIN races ra ON cr.raceId = ra.raceId
  GROUP BY cr.constructorId
),
dim_team AS (
  SELECT CAST(row_number() OVER (ORDER BY c.constructorId) AS INTEGER) AS team_sk,
         c.constructorId AS team_id, c.constructorRef AS team_ref, c.name AS team_name,
         CASE WHEN c.nationality IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE c.nationality END AS nationality,
         CASE WHEN ty.n_rows IS NULL THEN NULL
              WHEN ty.median_year IS NULL THEN 'Desconocido'
              WHEN ty.median_year <= 1966 THEN 'Aspiracion natural 1950-66'
              WHEN ty.median_year <= 1976 THEN 'Era DFV 1967-76'
              WHEN ty.median_year <= 1988 THEN 'Era turbo 1977-88'
              WHEN ty.median_year <= 2005 THEN 'NA moderno 1989-2005'
              WHEN ty.median_year <= 2013 THEN 'Era V8 2006-13'
              ELSE 'Era hibrida 2014+' END AS team_era
  FROM constructors c LEFT JOIN team_years ty ON c.constructorId = ty.constructorId
),
dim_circuit AS (
  SELECT CAST(row_number() OVER (ORDER BY circuitId) AS INTEGER) AS circuit_sk,
         circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name,
         CASE WHEN location IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE location END AS locality,
         CASE WHEN country IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE country END AS country,
         TRY_CAST(lat AS DECIMAL(9,6)) AS latitude, TRY_CAST(lng AS DECIMAL(9,6)) AS longitude
  FROM circuits
),
dim_status AS (
  SELECT CAST(row_number() OVER (ORDER BY statusId) AS INTEGER) AS status_sk,
         statusId AS status_id,
         CASE WHEN status IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL ELSE status END AS description,
         CASE WHEN status IS NULL OR status IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN 'Otro'
              WHEN status = 'Finished' OR contains(status, '+') OR contains(status, 'Lap') THEN 'Finalizado'
              WHEN contains(lower(status), 'engine') OR contains(lower(status), 'gearbox')
                OR contains(lower(status), 'transmission') OR contains(lower(status), 'clutch')
                OR contains(lower(status), 'hydraulics') OR contains(lower(status), 'electrical')
                OR contains(lower(status), 'brakes') OR contains(lower(status), 'suspension')
                OR contains(lower(status), 'overheating') OR contains(lower(status), 'mechanical')
                OR contains(lower(status), 'turbo') OR contains(lower(status), 'ers')
                OR contains(lower(status), 'battery') OR contains(lower(status), 'tyre')
                OR contains(lower(status), 'puncture') OR contains(lower(status), 'wheel')
                OR contains(lower(status), 'driveshaft') OR contains(lower(status), 'steering')
                OR contains(lower(status), 'power unit') OR contains(lower(status), 'pneumatics')
                OR contains(lower(status), 'oil pressure') THEN 'Abandono mecanico'
              WHEN contains(lower(status), 'accident') OR contains(lower(status), 'collision')
                OR contains(lower(status), 'spun off') THEN 'Accidente'
              WHEN contains(lower(status), 'disqualified') OR contains(lower(status), 'excluded')
                OR contains(lower(status), 'not classified') OR contains(lower(status), 'did not qualify')
                OR contains(lower(status), '107% rule') OR contains(lower(status), 'underweight') THEN 'Descalificado'
              ELSE 'Otro' END AS category
  FROM finish_status
),
results_t AS (
  SELECT resultId, raceId, driverId, constructorId, statusId, grid, positionOrder, points, laps,
         CASE WHEN milliseconds IN ('\N','NA','N/A','n/a','NULL','null','NaN','nan','None','') THEN NULL
              ELSE CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,6))) AS BIGINT) END AS total_ms
  FROM results
),
resolved AS (
  SELECT r.resultId, r.raceId, r.driverId, d.driver_sk, t.team_sk, c.circuit_sk, dr.race_sk, s.status_sk,
         CAST(r.grid AS SMALLINT) AS grid, CAST(r.positionOrder AS SMALLINT) AS finish,
         CAST(coalesce(r.points, 0) AS DECIMAL(5,2)) AS points,
         CAST(coalesce(r.laps, 0) AS SMALLINT) AS laps, r.total_ms,
         CAST(r.grid - r.positionOrder AS SMALLINT) AS gain,
         s.category <> 'Finalizado' AS is_dnf, dr.season
  FROM results_t r
  JOIN dim_driver d ON r.driverId = d.driver_id
  JOIN dim_team t ON r.constructorId = t.team_id
  JOIN dim_race dr ON r.raceId = dr.race_id
  JOIN races ra ON r.raceId = ra.raceId
  JOIN dim_circuit c ON ra.circuitId = c.circuit_id
  JOIN dim_status s ON r.statusId = s.status_id
),
first_delivery AS (
  SELECT * FROM resolved
  QUALIFY row_number() OVER (PARTITION BY driver_sk, race_sk ORDER BY resultId) = 1
),
stop_counts AS (
  SELECT raceId, driverId, count(*) AS n FROM pit_stops GROUP BY raceId, driverId
),
fact_result AS (
  SELECT f.driver_sk, f.team_sk, f.circuit_sk, f.race_sk, f.status_sk, f.grid, f.finish, f.points,
         f.laps, CAST(coalesce(p.n, 0) AS SMALLINT) AS stops, f.total_ms, f.gain, f.is_dnf, f.season,
         f.resultId AS result_id
  FROM first_delivery f LEFT JOIN stop_counts p ON f.raceId = p.raceId AND f.driverId = p.driverId
)
