-- The customers of both 2023 and 2024.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
years AS (
    SELECT customer_tk, year(invoice_date) AS sale_year, coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT customer_tk, earlier.revenue AS earlier_revenue, later.revenue AS later_revenue
FROM years earlier
JOIN years later USING (customer_tk)
WHERE earlier.sale_year = 2023 AND later.sale_year = 2024
