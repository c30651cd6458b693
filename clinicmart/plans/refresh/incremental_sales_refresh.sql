-- The lines that each of three runs adds to each invoice month.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
)
SELECT sale_month AS month_start,
       CASE WHEN loaded_at < DATE '2024-01-01' THEN 1 WHEN loaded_at < DATE '2025-01-01' THEN 2 ELSE 3 END AS run_no,
       count(*) AS line_count, coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM lines
GROUP BY ALL
