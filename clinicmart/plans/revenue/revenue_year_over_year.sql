-- Each clinic's revenue in every month through June 2025, a year before it, and over the last twelve.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE clinic_tk IS NOT NULL AND date_field IS NOT NULL
),
calendar AS (
    SELECT clinic_tk, unnest(generate_series(min(sale_month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM lines
    GROUP BY clinic_tk
),
aged AS (
    SELECT clinic_tk, month_start, billed, date_diff('month', sale_month, month_start) AS age
    FROM calendar
    JOIN lines USING (clinic_tk)
)
SELECT clinic_tk, month_start,
       coalesce(sum(billed) FILTER (age = 0), 0)::DECIMAL(23, 2) AS revenue,
       coalesce(sum(billed) FILTER (age = 12), 0)::DECIMAL(23, 2) AS prior_year_revenue,
       coalesce(sum(billed) FILTER (age BETWEEN 0 AND 11), 0)::DECIMAL(23, 2) AS trailing_revenue,
       CASE WHEN prior_year_revenue > 0 THEN (revenue - prior_year_revenue) / prior_year_revenue END AS growth
FROM aged
GROUP BY clinic_tk, month_start
