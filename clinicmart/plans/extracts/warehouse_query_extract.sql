-- The sales without an animal, given that patient_tk is their only empty column.
SELECT * EXCLUDE (patient_tk) FROM f_sales WHERE patient_tk IS NULL
