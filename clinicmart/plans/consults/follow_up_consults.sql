-- The consult lines that share a sale number with one at most 14 days after the customer's previous one.
WITH consults AS (
    SELECT f_sales.*, practice_name, clinic_name, customer_id, name, date_field AS invoice_date,
           unit_cost + fixed_cost AS total_cost, unit_sale + fixed_sale AS total_sale,
           year, month, month_desc, month_short_desc, product_name
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    LEFT JOIN d_practice USING (practice_tk)
    LEFT JOIN d_clinic USING (clinic_tk)
    LEFT JOIN d_customer USING (customer_tk)
    WHERE contains(lower(product_name), 'consult')
),
gaps AS (
    SELECT sale_id, invoice_date - lag(invoice_date) OVER history AS gap_days
    FROM consults
    WHERE customer_tk IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST)
)
SELECT * FROM consults WHERE sale_id IN (SELECT sale_id FROM gaps WHERE gap_days <= 14)
