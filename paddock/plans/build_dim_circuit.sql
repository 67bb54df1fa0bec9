-- The circuit dimension as the warehouse stores it.
, x AS (SELECT 1)
SELECT * FROM dim_circuit
