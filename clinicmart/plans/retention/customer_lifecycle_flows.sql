-- Each month's new, continuing, returning and dropped customers, and the base that they make.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
),
ages AS (
    SELECT DISTINCT month_start, customer_tk, date_diff('month', sale_month, month_start) AS age
    FROM lines
    JOIN months ON sale_month <= month_start
),
standing AS (
    SELECT month_start, customer_tk, min(age) AS latest, bool_or(age = 0) AS present, bool_or(age > 0) AS known,
           bool_or(age BETWEEN 1 AND 18) AS recent
    FROM ages
    GROUP BY ALL
)
SELECT month_start,
       count(*) FILTER (present AND NOT known) AS new_customers,
       count(*) FILTER (present AND recent) AS continuing_customers,
       count(*) FILTER (present AND known AND NOT recent) AS returning_customers,
       count(*) FILTER (latest = 18) AS dropped_customers,
       count(*) FILTER (latest < 18) AS base_customers
FROM months
LEFT JOIN standing USING (month_start)
GROUP BY ALL
