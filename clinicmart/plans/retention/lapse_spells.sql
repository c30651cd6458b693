-- The runs of at least 12 calendar months without a line, through June 2025.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field <= DATE '2025-06-30'
),
waits AS (
    SELECT customer_tk, invoice_date AS last_date,
           lead(invoice_date) OVER (PARTITION BY customer_tk ORDER BY invoice_date) AS return_date
    FROM lines
)
SELECT *, (date_diff('month', last_date, coalesce(return_date, DATE '2025-07-01')) - 1)::INT AS empty_months
FROM waits
WHERE empty_months >= 12
