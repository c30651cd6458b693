-- A consult opens a window of 14 days, and the first consult beyond it opens the next.
WITH RECURSIVE lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           contains(lower(product_name), 'consult') AS is_consult
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
consult_days AS (
    SELECT DISTINCT customer_tk, invoice_date FROM lines WHERE is_consult
),
windows AS (
    SELECT customer_tk, min(invoice_date) AS initial_date FROM consult_days GROUP BY ALL
    UNION ALL
    SELECT customer_tk, min(invoice_date)
    FROM windows
    JOIN consult_days USING (customer_tk)
    WHERE invoice_date > initial_date + 14
    GROUP BY ALL
)
SELECT customer_tk, initial_date, max(invoice_date) AS last_date, (count(*) - 1)::INT AS recheck_days
FROM windows
JOIN consult_days USING (customer_tk)
WHERE invoice_date BETWEEN initial_date AND initial_date + 14
GROUP BY ALL
