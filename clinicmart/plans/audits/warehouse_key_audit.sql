-- The null and unmatched values of every foreign key.
WITH audit (table_name, column_name, row_count, null_rows, unmatched_rows, unmatched_keys) AS (
    SELECT 'f_sales', 'practice_tk',
           count(*), count(*) - count(practice_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(practice_tk IN (SELECT practice_tk FROM d_practice), NULL, practice_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'clinic_tk',
           count(*), count(*) - count(clinic_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(clinic_tk IN (SELECT clinic_tk FROM d_clinic), NULL, clinic_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'customer_tk',
           count(*), count(*) - count(customer_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(customer_tk IN (SELECT customer_tk FROM d_customer), NULL, customer_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'patient_tk',
           count(*), count(*) - count(patient_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(patient_tk IN (SELECT patient_tk FROM d_patient), NULL, patient_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'user_tk',
           count(*), count(*) - count(user_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(user_tk IN (SELECT user_tk FROM d_user), NULL, user_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'product_tk',
           count(*), count(*) - count(product_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(product_tk IN (SELECT product_tk FROM d_product), NULL, product_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'f_sales', 'invoice_date_tk',
           count(*), count(*) - count(invoice_date_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(invoice_date_tk IN (SELECT date_tk FROM d_date), NULL, invoice_date_tk) AS stray
          FROM f_sales)
    UNION ALL
    SELECT 'd_customer', 'created_tk',
           count(*), count(*) - count(created_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(created_tk IN (SELECT date_tk FROM d_date), NULL, created_tk) AS stray
          FROM d_customer)
    UNION ALL
    SELECT 'd_customer', 'practice_tk',
           count(*), count(*) - count(practice_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(practice_tk IN (SELECT practice_tk FROM d_practice), NULL, practice_tk) AS stray
          FROM d_customer)
    UNION ALL
    SELECT 'd_customer', 'clinic_tk',
           count(*), count(*) - count(clinic_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(clinic_tk IN (SELECT clinic_tk FROM d_clinic), NULL, clinic_tk) AS stray
          FROM d_customer)
    UNION ALL
    SELECT 'd_clinic', 'practice_tk',
           count(*), count(*) - count(practice_tk), count(stray), count(DISTINCT stray)
    FROM (SELECT *, if(practice_tk IN (SELECT practice_tk FROM d_practice), NULL, practice_tk) AS stray
          FROM d_clinic)
)
SELECT * FROM audit
