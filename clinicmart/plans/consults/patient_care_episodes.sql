-- Each animal's chains of consults at most 14 days apart, with all that was billed during them.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           contains(lower(product_name), 'consult') AS is_consult
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL AND patient_tk IS NOT NULL
),
gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_tk, patient_tk ORDER BY invoice_date) AS gap
    FROM (SELECT DISTINCT customer_tk, patient_tk, invoice_date FROM lines WHERE is_consult)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY customer_tk, patient_tk ORDER BY invoice_date) AS episode
    FROM gaps
),
episodes AS (
    SELECT customer_tk, patient_tk, episode,
           min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*)::INT AS consult_days
    FROM numbered
    GROUP BY ALL
)
SELECT customer_tk, patient_tk, first_date, last_date, consult_days,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM episodes
JOIN lines USING (customer_tk, patient_tk)
WHERE invoice_date BETWEEN first_date AND last_date
GROUP BY ALL
