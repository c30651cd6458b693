-- Each clinic's monthly customers, with the number, animals and revenue of the active ones.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    JOIN d_date ON date_tk = invoice_date_tk
    JOIN d_clinic USING (clinic_tk)
    JOIN d_practice ON d_practice.practice_tk = d_clinic.practice_tk
    JOIN d_user USING (user_tk)
    JOIN d_product USING (product_tk)
    JOIN d_patient USING (patient_tk)
    JOIN d_customer USING (customer_tk)
    WHERE date_field IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM (SELECT DISTINCT customer_tk, sale_month FROM lines) earlier
        WHERE earlier.customer_tk = lines.customer_tk
          AND date_diff('month', earlier.sale_month, lines.sale_month) BETWEEN 1 AND 18
    ) AS is_active
    FROM lines
    WHERE invoice_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
)
SELECT clinic_tk, sale_month AS month_start,
       count(DISTINCT customer_tk) AS customers,
       count(DISTINCT customer_tk) FILTER (is_active) AS active_customers,
       count(DISTINCT patient_tk) FILTER (is_active) AS active_patients,
       coalesce(sum(billed) FILTER (is_active), 0)::DECIMAL(23, 2) AS active_revenue
FROM judged
GROUP BY ALL
