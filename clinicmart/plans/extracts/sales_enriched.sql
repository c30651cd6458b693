-- Every sale line with the details behind its keys, and its totals.
SELECT f_sales.*, practice_name, clinic_name, customer_id, name, date_field AS invoice_date,
       unit_cost + fixed_cost AS total_cost, unit_sale + fixed_sale AS total_sale,
       year, month, month_desc, month_short_desc, product_name
FROM f_sales
LEFT JOIN d_date ON date_tk = invoice_date_tk
LEFT JOIN d_product USING (product_tk)
LEFT JOIN d_practice USING (practice_tk)
LEFT JOIN d_clinic USING (clinic_tk)
LEFT JOIN d_customer USING (customer_tk)
