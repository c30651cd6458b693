-- The dental visits with a consult of the same customer 0 to 14 days earlier.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           contains(lower(product_name), 'consult') AS is_consult,
           contains(lower(product_name), 'dental') AS is_dental
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
)
SELECT DISTINCT clinic_tk, customer_tk, invoice_date
FROM lines dental
WHERE is_dental AND EXISTS (
    SELECT 1 FROM lines consult
    WHERE consult.is_consult AND consult.customer_tk = dental.customer_tk
      AND dental.invoice_date BETWEEN consult.invoice_date AND consult.invoice_date + 14
)
