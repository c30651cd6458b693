-- The open accounts with their registration date, home practice and home clinic.
SELECT d_customer.*, date_field, year, month, month_desc, month_short_desc, practice_name, clinic_name
FROM d_customer
LEFT JOIN d_date ON date_tk = created_tk
LEFT JOIN d_practice USING (practice_tk)
LEFT JOIN d_clinic USING (clinic_tk)
WHERE active = 1 AND created_tk IS NOT NULL
