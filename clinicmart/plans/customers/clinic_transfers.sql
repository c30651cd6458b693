-- The moves between clinics from one day of a customer to their next.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
steps AS (
    SELECT customer_tk, min(clinic_tk) AS to_clinic_tk,
           lag(min(clinic_tk)) OVER (PARTITION BY customer_tk ORDER BY invoice_date) AS from_clinic_tk
    FROM lines
    SEMI JOIN d_clinic USING (clinic_tk)
    GROUP BY customer_tk, invoice_date
)
SELECT from_clinic_tk, to_clinic_tk, count(*) AS moves, count(DISTINCT customer_tk) AS customers,
       coalesce(origin.practice_tk = destination.practice_tk, false) AS same_practice
FROM steps
JOIN d_clinic origin ON origin.clinic_tk = from_clinic_tk
JOIN d_clinic destination ON destination.clinic_tk = to_clinic_tk
WHERE from_clinic_tk <> to_clinic_tk
GROUP BY ALL
