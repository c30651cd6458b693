-- The lines of each category per clinic, customer and day.
WITH lines AS (
    SELECT clinic_tk, customer_tk, date_field AS invoice_date, product_name
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    JOIN d_product USING (product_tk)
)
SELECT 'consult' AS category, clinic_tk, customer_tk, invoice_date, count(*) AS line_count
FROM lines
WHERE contains(lower(product_name), 'consult')
GROUP BY ALL
UNION ALL
SELECT 'dental', clinic_tk, customer_tk, invoice_date, count(*)
FROM lines
WHERE contains(lower(product_name), 'dental')
GROUP BY ALL
