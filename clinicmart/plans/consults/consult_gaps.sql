-- Each consult line with the customer's previous one.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           contains(lower(product_name), 'consult') AS is_consult
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
)
SELECT customer_tk, sale_id, invoice_date,
       lag(invoice_date) OVER history AS previous_date,
       (invoice_date - previous_date)::INT AS gap_days
FROM lines
WHERE is_consult
WINDOW history AS (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST)
