-- Each customer's fifth among all customers by recency, frequency and spending, as of 2025-06-15.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field <= DATE '2025-06-15'
),
customers AS (
    SELECT customer_tk, (DATE '2025-06-15' - max(invoice_date))::INT AS recency_days,
           count(DISTINCT invoice_date)::INT AS visit_days, coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
