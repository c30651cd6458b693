-- The buyers and revenue of each cohort of first-time customers in every later month.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
cohorts AS (
    SELECT customer_tk, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM lines
    GROUP BY customer_tk
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_tk) AS customers, customers / cohort_size AS retention,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM lines
JOIN cohorts USING (customer_tk)
GROUP BY cohort_month, months_since, cohort_size
