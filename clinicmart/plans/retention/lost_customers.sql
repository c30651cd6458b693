-- The customers of 2023 without a line in 2024.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
)
SELECT customer_tk, max(invoice_date) AS last_date, count(*) AS line_count,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM lines
WHERE year(invoice_date) = 2023 AND customer_tk NOT IN (SELECT customer_tk FROM lines WHERE year(invoice_date) = 2024)
GROUP BY ALL
