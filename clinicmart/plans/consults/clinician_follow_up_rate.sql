-- The share of each clinician's consults with another consult 1 to 14 days later.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date,
           contains(lower(product_name), 'consult') AS is_consult
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lines later
        WHERE later.is_consult AND later.customer_tk = seen.customer_tk
          AND later.invoice_date BETWEEN seen.invoice_date + 1 AND seen.invoice_date + 14
    ) AS followed
    FROM (SELECT DISTINCT user_tk, customer_tk, invoice_date FROM lines WHERE is_consult) seen
)
SELECT user_tk, year(invoice_date)::INT AS consult_year, user_name,
       count(*) AS consults, count(*) FILTER (followed) AS followed_up, avg(followed::INT) AS follow_up_rate
FROM judged
JOIN d_user USING (user_tk)
WHERE clinician = 1
GROUP BY ALL
