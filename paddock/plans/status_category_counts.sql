-- Statuses per category.
, x AS (SELECT 1)
SELECT category, count(*) AS statuses FROM dim_status GROUP BY category
