-- Each clinic's customers and revenue in the year before each anchor, in all and of the lapsed.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
anchors AS (
    SELECT unnest(generate_series(DATE '2018-08-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS anchor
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
SELECT anchor AS anchor_month, clinic_tk,
       count(DISTINCT customer_tk) AS customers,
       coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue,
       count(DISTINCT customer_tk) FILTER (lapsed) AS lapsed_customers,
       coalesce(sum(billed) FILTER (lapsed), 0)::DECIMAL(23, 2) AS lapsed_revenue
FROM earlier
GROUP BY ALL
