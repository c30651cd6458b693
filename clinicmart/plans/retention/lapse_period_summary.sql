-- Each lapse period with its customers and those of them who lapsed.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
anchors AS (
    SELECT unnest(generate_series(DATE '2018-08-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS anchor
),
periods AS (
    SELECT anchor, (row_number() OVER (ORDER BY anchor))::INT AS period_no FROM anchors
),
stayed AS (
    SELECT DISTINCT anchor, customer_tk, true AS came_back
    FROM lines
    JOIN anchors ON invoice_date >= anchor AND invoice_date < anchor + INTERVAL 12 MONTH
),
earlier AS (
    SELECT anchor, lines.*, came_back IS NULL AS lapsed
    FROM lines
    JOIN anchors ON invoice_date >= anchor - INTERVAL 12 MONTH AND invoice_date < anchor
    LEFT JOIN stayed USING (anchor, customer_tk)
)
SELECT period_no,
       period_no || '. ' || strftime(anchor, '%d-%b-%Y') || ' to '
           || strftime(anchor + INTERVAL 12 MONTH - INTERVAL 1 DAY, '%d-%b-%Y') AS l_period,
       (anchor - INTERVAL 12 MONTH)::DATE AS earlier_start, anchor - 1 AS earlier_end,
       anchor AS later_start, (anchor + INTERVAL 12 MONTH)::DATE - 1 AS later_end,
       count(DISTINCT customer_tk) AS customers,
       count(DISTINCT customer_tk) FILTER (lapsed) AS lapsed_customers,
       lapsed_customers / nullif(customers, 0) AS lapse_rate
FROM periods
LEFT JOIN earlier USING (anchor)
GROUP BY period_no, anchor
