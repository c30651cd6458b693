-- The animals of open accounts whose last vaccination was over a year before 2025-06-15.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, max(date_field) OVER (PARTITION BY patient_tk) AS last_seen
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE date_field <= DATE '2025-06-15'
),
latest AS (
    SELECT patient_tk, customer_tk, invoice_date AS last_date, last_seen
    FROM lines
    JOIN d_product USING (product_tk)
    WHERE contains(lower(product_name), 'vacc') AND customer_tk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_tk ORDER BY invoice_date DESC, customer_tk DESC) = 1
)
SELECT patient_tk, patient_id, customer_tk, name, clinic_tk, last_date,
       (last_date + INTERVAL 12 MONTH)::DATE AS due_date, (DATE '2025-06-15' - due_date)::INT AS days_overdue,
       (SELECT count(*) FROM range(1, 100) WHERE last_date + to_years(range::INT) < DATE '2025-06-15')::INT AS missed,
       last_seen
FROM latest
JOIN d_patient USING (patient_tk)
JOIN d_customer USING (customer_tk)
WHERE active = 1 AND created_tk IS NOT NULL AND days_overdue > 0
