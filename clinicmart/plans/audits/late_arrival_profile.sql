-- How many days after their date each clinic's lines were loaded.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE date_field IS NOT NULL
)
SELECT clinic_tk, count(*) AS line_count,
       count(*) FILTER (delay < 0) AS postdated_lines, count(*) FILTER (delay > 1) AS late_lines,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay_days, max(delay) AS max_delay_days
FROM (SELECT clinic_tk, (loaded_at::DATE - invoice_date)::INT AS delay FROM lines)
GROUP BY clinic_tk
