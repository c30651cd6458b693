-- Each practice's revenue as the seller and as the clinic's present owner, and what lies between.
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
),
judged AS (
    SELECT practice_tk, owner_tk, unit_sale + fixed_sale AS billed,
           missing = '' AS complete, practice_tk IS DISTINCT FROM owner_tk AS moved
    FROM checked
)
SELECT practice_tk,
       coalesce(sum(billed) FILTER (is_seller), 0)::DECIMAL(23, 2) AS sales_revenue,
       coalesce(sum(billed) FILTER (is_seller AND NOT complete), 0)::DECIMAL(23, 2) AS lost_revenue,
       coalesce(sum(billed) FILTER (is_seller AND complete AND moved), 0)::DECIMAL(23, 2) AS moved_out,
       coalesce(sum(billed) FILTER (NOT is_seller AND moved), 0)::DECIMAL(23, 2) AS moved_in,
       coalesce(sum(billed) FILTER (NOT is_seller), 0)::DECIMAL(23, 2) AS visit_revenue
FROM (
    SELECT true AS is_seller, * FROM judged
    UNION ALL
    SELECT false, * REPLACE (owner_tk AS practice_tk) FROM judged WHERE complete
)
GROUP BY ALL
