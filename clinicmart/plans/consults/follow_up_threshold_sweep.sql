-- The number of follow-up lines and dental visits under each threshold from 0 to 60 days.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           contains(lower(product_name), 'consult') AS is_consult,
           contains(lower(product_name), 'dental') AS is_dental
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
),
consults AS (
    SELECT * FROM lines WHERE is_consult
),
gaps AS (
    SELECT sale_id, invoice_date - lag(invoice_date) OVER history AS gap_days
    FROM consults
    WHERE customer_tk IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST)
),
dental_gaps AS (
    SELECT dental.clinic_tk, customer_tk, dental.invoice_date,
           min(dental.invoice_date - consults.invoice_date) AS gap_days
    FROM lines dental
    JOIN consults USING (customer_tk)
    WHERE dental.is_dental AND consults.invoice_date <= dental.invoice_date
    GROUP BY ALL
)
SELECT days_threshold::INT AS days_threshold,
       (SELECT count(*) FROM consults
        WHERE sale_id IN (SELECT sale_id FROM gaps WHERE gap_days <= days_threshold)) AS follow_up_lines,
       (SELECT count(*) FROM dental_gaps WHERE gap_days <= days_threshold) AS dental_visits
FROM generate_series(0, 60) thresholds (days_threshold)
