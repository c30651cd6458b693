-- The open accounts that lapsed in the latest period, ranked by revenue within their home clinic.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
earlier AS (
    SELECT customer_tk, max(invoice_date) AS last_date, count(DISTINCT patient_tk) AS patients,
           coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
    FROM lines
    WHERE invoice_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
    GROUP BY ALL
)
SELECT customer_tk, customer_id, name, clinic_tk, last_date, patients, revenue,
       row_number() OVER (PARTITION BY clinic_tk ORDER BY revenue DESC, customer_tk) AS position
FROM d_customer
JOIN earlier USING (customer_tk)
WHERE active = 1 AND created_tk IS NOT NULL AND customer_tk NOT IN (
    SELECT customer_tk FROM lines WHERE invoice_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
)
