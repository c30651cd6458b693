-- The customers of each year before an anchor by their aftercare in it, with those who lapsed and were expected to.
WITH named AS (
    SELECT sale_id, customer_tk, date_field AS day,
           contains(lower(product_name), 'consult') AS consult, contains(lower(product_name), 'dental') AS dental
    FROM f_sales
    JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
followed AS (
    SELECT sale_id FROM named WHERE consult
    QUALIFY day - lag(day) OVER (PARTITION BY customer_tk ORDER BY day, sale_id NULLS LAST) <= 14
),
lines AS (
    SELECT customer_tk, day, consult AND sale_id IN (SELECT sale_id FROM followed) AS follow_up,
           dental AND EXISTS (
               SELECT 1 FROM named earlier
               WHERE earlier.consult AND earlier.customer_tk = named.customer_tk AND named.day - earlier.day BETWEEN 0 AND 14
           ) AS dental_work
    FROM named
),
customers AS (
    SELECT anchor::DATE AS anchor_month, count(DISTINCT day) FILTER (day < anchor) AS visit_days,
           count(*) FILTER (follow_up AND day < anchor) > 0 AS had_follow_up,
           count(*) FILTER (dental_work AND day < anchor) > 0 AS had_dental, max(day) < anchor AS lapsed
    FROM generate_series(DATE '2018-08-01', DATE '2024-07-01', INTERVAL 1 MONTH) anchors (anchor)
    JOIN lines ON day >= anchor - INTERVAL 1 YEAR AND day < anchor + INTERVAL 1 YEAR
    GROUP BY anchor, customer_tk
    HAVING visit_days > 0
)
SELECT anchor_month, had_follow_up, had_dental, count(*) AS customers, count(*) FILTER (lapsed) AS lapsed_customers,
       sum(share) AS expected_lapsed
FROM (SELECT *, avg(lapsed::INT) OVER (PARTITION BY anchor_month, visit_days) AS share FROM customers)
GROUP BY ALL
