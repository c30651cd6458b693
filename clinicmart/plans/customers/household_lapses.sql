-- The accounts that lapsed in the latest period, with the last purchase of any account linked to them.
WITH RECURSIVE lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE date_field BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
),
buyers AS (
    SELECT customer_tk, max(invoice_date) AS last_date FROM lines GROUP BY ALL
),
keepers AS (
    SELECT DISTINCT customer_tk, patient_tk
    FROM f_sales
    SEMI JOIN d_customer USING (customer_tk)
    SEMI JOIN d_patient USING (patient_tk)
),
links AS (
    SELECT one.customer_tk AS origin, other.customer_tk AS destination
    FROM keepers one JOIN keepers other USING (patient_tk)
    UNION
    SELECT one.customer_tk, other.customer_tk
    FROM d_customer one JOIN d_customer other USING (customer_id)
    WHERE customer_id <> ''
),
reach AS (
    SELECT customer_tk, customer_tk AS relative FROM d_customer
    UNION
    SELECT customer_tk, destination FROM reach JOIN links ON origin = relative
)
SELECT reach.customer_tk, min(relative) AS household_tk, count(*) AS household_size, own.last_date,
       max(other.last_date) AS household_last_date, household_last_date < DATE '2024-07-01' AS household_lapsed
FROM reach
JOIN buyers own USING (customer_tk)
LEFT JOIN buyers other ON other.customer_tk = relative
WHERE own.last_date < DATE '2024-07-01'
GROUP BY reach.customer_tk, own.last_date
