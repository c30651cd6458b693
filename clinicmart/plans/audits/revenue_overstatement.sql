-- Each clinic's monthly lines and revenue, with and without copies and superseded loads.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
),
judged AS (
    SELECT *, sale_id IS NULL OR (
        loaded_at = max(loaded_at) OVER (PARTITION BY sale_id, visit_id) AND row_number() OVER (PARTITION BY lines) = 1
    ) AS stands
    FROM lines
)
SELECT clinic_tk, sale_month AS month_start, count(*) AS reported_lines, count(*) FILTER (stands) AS corrected_lines,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS reported_revenue,
       coalesce(sum(billed) FILTER (stands), 0)::DECIMAL(23, 2) AS corrected_revenue,
       coalesce(sum(billed) FILTER (NOT stands), 0)::DECIMAL(23, 2) AS overstatement
FROM judged
GROUP BY ALL
