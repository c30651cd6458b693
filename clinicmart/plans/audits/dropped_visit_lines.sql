-- The sale lines that fail to match a dimension of the visit extract.
WITH checked AS (
    SELECT f_sales.*, d_clinic.practice_tk AS owner_tk, concat_ws(',',
        if(d_clinic.clinic_tk IS NULL, 'clinic', NULL),
        if(d_customer.customer_tk IS NULL, 'customer', NULL),
        if(d_date.date_tk IS NULL, 'date', NULL),
        if(d_patient.patient_tk IS NULL, 'patient', NULL),
        if(d_clinic.clinic_tk IS NOT NULL AND d_practice.practice_tk IS NULL, 'practice', NULL),
        if(d_product.product_tk IS NULL, 'product', NULL),
        if(d_user.user_tk IS NULL, 'user', NULL)
    ) AS missing
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_clinic USING (clinic_tk)
    LEFT JOIN d_practice ON d_practice.practice_tk = d_clinic.practice_tk
    LEFT JOIN d_user USING (user_tk)
    LEFT JOIN d_product USING (product_tk)
    LEFT JOIN d_patient USING (patient_tk)
    LEFT JOIN d_customer USING (customer_tk)
)
SELECT * EXCLUDE (owner_tk) FROM checked WHERE missing <> ''
