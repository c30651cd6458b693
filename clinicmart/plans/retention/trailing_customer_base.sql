-- The distinct customers and animals of each clinic in the 18 months before each month.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE clinic_tk IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
)
SELECT clinic_tk, month_start, count(DISTINCT customer_tk) AS customers, count(DISTINCT patient_tk) AS patients
FROM lines
JOIN months ON invoice_date >= month_start - INTERVAL 18 MONTH AND invoice_date < month_start
GROUP BY ALL
