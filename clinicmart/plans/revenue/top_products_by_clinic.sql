-- Each clinic's ten products with the most revenue in every year.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE clinic_tk IS NOT NULL AND date_field IS NOT NULL AND product_tk IS NOT NULL
),
products AS (
    SELECT clinic_tk, year(invoice_date)::INT AS sale_year, product_tk, count(*) AS line_count,
           coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT clinic_tk, sale_year,
       (row_number() OVER (PARTITION BY clinic_tk, sale_year ORDER BY revenue DESC, product_tk))::INT AS position,
       product_tk, product_name, line_count, revenue
FROM products
LEFT JOIN d_product USING (product_tk)
QUALIFY position <= 10
