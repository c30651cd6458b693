-- Every month from each clinic's first line to its last, with its trading days and lines.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           date_trunc('month', date_field)::DATE AS sale_month
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE clinic_tk IS NOT NULL AND date_field IS NOT NULL
),
calendar AS (
    SELECT clinic_tk, unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month
    FROM lines
    GROUP BY clinic_tk
)
SELECT clinic_tk, sale_month AS month_start, last_day(sale_month) AS month_end,
       day(last_day(sale_month))::INT AS days_in_month,
       count(DISTINCT invoice_date)::INT AS trading_days, count(invoice_date) AS line_count
FROM calendar
LEFT JOIN lines USING (clinic_tk, sale_month)
GROUP BY ALL
