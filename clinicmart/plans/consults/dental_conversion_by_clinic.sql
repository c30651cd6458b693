-- The share of each clinic's monthly consult visits with a dental sale 0 to 14 days later.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           date_trunc('month', date_field)::DATE AS sale_month,
           contains(lower(product_name), 'consult') AS is_consult,
           contains(lower(product_name), 'dental') AS is_dental
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
waits AS (
    SELECT *, (
        SELECT min(dental.invoice_date) FROM lines dental
        WHERE dental.is_dental AND dental.customer_tk = visit.customer_tk
          AND dental.invoice_date BETWEEN visit.invoice_date AND visit.invoice_date + 14
    ) - invoice_date AS wait
    FROM (SELECT DISTINCT clinic_tk, customer_tk, invoice_date, sale_month FROM lines WHERE is_consult) visit
)
SELECT clinic_tk, sale_month AS month_start, count(*) AS consult_visits, count(wait) AS converted,
       count(wait) / count(*) AS conversion_rate, avg(wait) AS mean_days
FROM waits
GROUP BY ALL
