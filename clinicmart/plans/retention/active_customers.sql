-- The visit lines from 2020 to 2025 whose customer has another in the 18 months before their month.
WITH visits AS (
    SELECT visit_id, sale_id, f_sales.clinic_tk, customer_tk, customer_id, active, patient_id,
           practice_name, clinic_name, user_name, product_name, unit_cost, fixed_cost, unit_sale, fixed_sale,
           date_tk, date_field, month, year, clinician
    FROM f_sales
    JOIN d_date ON date_tk = invoice_date_tk
    JOIN d_clinic USING (clinic_tk)
    JOIN d_practice ON d_practice.practice_tk = d_clinic.practice_tk
    JOIN d_user USING (user_tk)
    JOIN d_product USING (product_tk)
    JOIN d_patient USING (patient_tk)
    JOIN d_customer USING (customer_tk)
)
SELECT *
FROM visits
WHERE date_field BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' AND EXISTS (
    SELECT 1 FROM (SELECT DISTINCT customer_tk, date_field FROM visits) earlier
    WHERE earlier.customer_tk = visits.customer_tk
      AND date_diff('month', earlier.date_field, visits.date_field) BETWEEN 1 AND 18
)
