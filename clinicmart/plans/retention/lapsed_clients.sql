-- For each anchor, the previous 12 months' lines of customers without a line in the next 12.
WITH sales AS (
    SELECT f_sales.*, practice_name, clinic_name, customer_id, name, date_field AS invoice_date,
           unit_cost + fixed_cost AS total_cost, unit_sale + fixed_sale AS total_sale,
           year, month, month_desc, month_short_desc, product_name
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    LEFT JOIN d_practice USING (practice_tk)
    LEFT JOIN d_clinic USING (clinic_tk)
    LEFT JOIN d_customer USING (customer_tk)
),
anchors AS (
    SELECT unnest(generate_series(DATE '2018-08-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS anchor
),
periods AS (
    SELECT anchor, (row_number() OVER (ORDER BY anchor))::INT AS period_no FROM anchors
),
stayed AS (
    SELECT DISTINCT anchor, customer_tk
    FROM sales
    JOIN anchors ON invoice_date >= anchor AND invoice_date < anchor + INTERVAL 12 MONTH
)
SELECT sales.*,
       period_no || '. ' || strftime(anchor, '%d-%b-%Y') || ' to '
           || strftime(anchor + INTERVAL 12 MONTH - INTERVAL 1 DAY, '%d-%b-%Y') AS l_period
FROM sales
JOIN periods ON invoice_date >= anchor - INTERVAL 12 MONTH AND invoice_date < anchor
ANTI JOIN stayed USING (anchor, customer_tk)
