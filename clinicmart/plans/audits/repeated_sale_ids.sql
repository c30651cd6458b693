-- The sale numbers on more than one row.
SELECT sale_id, count(*) AS row_count, count(DISTINCT f_sales) AS distinct_rows, count(DISTINCT loaded_at) AS loads,
       count(DISTINCT visit_id) AS visits, count(DISTINCT customer_tk) AS customers
FROM f_sales
WHERE sale_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
