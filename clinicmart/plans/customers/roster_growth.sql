-- Each clinic's newly registered open accounts per month, and their running total.
WITH months AS (
    SELECT clinic_tk, date_trunc('month', date_field)::DATE AS month_start, count(*) AS new_customers,
           count(*) FILTER (customer_tk IN (SELECT customer_tk FROM f_sales)) AS buyers
    FROM d_customer
    JOIN d_date ON date_tk = created_tk
    WHERE active = 1 AND date_field IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new_customers) OVER (PARTITION BY clinic_tk ORDER BY month_start))::BIGINT AS roster_size FROM months
