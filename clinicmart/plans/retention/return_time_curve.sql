-- The Kaplan-Meier estimate of still being away some days after a visit, as of 2025-06-15.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field <= DATE '2025-06-15'
),
waits AS (
    SELECT lead(invoice_date) OVER (PARTITION BY customer_tk ORDER BY invoice_date) AS next_date,
           (coalesce(next_date, DATE '2025-06-15') - invoice_date)::INT AS wait_days
    FROM (SELECT DISTINCT customer_tk, invoice_date FROM lines)
),
steps AS (
    SELECT wait_days, (SELECT count(*) FROM waits other WHERE other.wait_days >= waits.wait_days) AS at_risk,
           count(*) AS returned
    FROM waits
    WHERE next_date IS NOT NULL
    GROUP BY wait_days
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY wait_days) AS still_away FROM steps
