-- The sale lines whose keys all match. The practice is the clinic's present owner.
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
