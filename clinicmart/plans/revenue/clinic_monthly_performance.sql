-- Each clinic's monthly visits, customers, revenue and margin.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month,
           contains(lower(product_name), 'consult') AS is_consult,
           contains(lower(product_name), 'dental') AS is_dental
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
)
SELECT clinic_tk, sale_month AS month_start, clinic_name, count(*) AS line_count,
       count(DISTINCT visit_id) AS visits, count(DISTINCT customer_tk) AS customers,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue,
       coalesce(sum(billed - unit_cost - fixed_cost), 0)::DECIMAL(23, 2) AS margin,
       coalesce(sum(billed) FILTER (is_consult), 0)::DECIMAL(23, 2) AS consult_revenue,
       coalesce(sum(billed) FILTER (is_dental), 0)::DECIMAL(23, 2) AS dental_revenue
FROM lines
LEFT JOIN d_clinic USING (clinic_tk)
GROUP BY ALL
