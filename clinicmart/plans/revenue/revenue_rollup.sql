-- Lines, customers and revenue in total, per year, per practice and per clinic.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
),
keyed AS (
    SELECT year(invoice_date)::INT AS sale_year, practice_tk, clinic_tk, customer_tk, billed FROM lines
)
SELECT level, sale_year, practice_tk, clinic_tk, count(*) AS line_count, count(DISTINCT customer_tk) AS customers,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM (
    SELECT 'total' AS level, * EXCLUDE (sale_year, practice_tk, clinic_tk) FROM keyed
    UNION ALL BY NAME SELECT 'year' AS level, * EXCLUDE (practice_tk, clinic_tk) FROM keyed
    UNION ALL BY NAME SELECT 'practice' AS level, * EXCLUDE (clinic_tk) FROM keyed
    UNION ALL BY NAME SELECT 'clinic' AS level, * FROM keyed
)
GROUP BY ALL
