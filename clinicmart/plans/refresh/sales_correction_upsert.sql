-- The rows of each sale's latest load, without copies.
SELECT DISTINCT *
FROM f_sales
WHERE sale_id IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sale_id, visit_id)
