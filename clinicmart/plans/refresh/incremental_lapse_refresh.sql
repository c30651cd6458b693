-- How the list of lapsed customers changed from 2025-03-15 to 2025-06-15.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
anchors AS (
    SELECT unnest(generate_series(DATE '2018-08-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS anchor
),
around AS (
    SELECT anchor AS anchor_month, customer_tk, invoice_date, loaded_at
    FROM lines
    JOIN anchors ON invoice_date >= anchor - INTERVAL 12 MONTH AND invoice_date < anchor + INTERVAL 12 MONTH
),
old_list AS (
    SELECT anchor_month, customer_tk
    FROM around
    WHERE loaded_at < DATE '2025-03-16' AND anchor_month <= DATE '2024-04-01'
    GROUP BY anchor_month, customer_tk
    HAVING max(invoice_date) < anchor_month
),
new_list AS (
    SELECT anchor_month, customer_tk
    FROM around
    GROUP BY anchor_month, customer_tk
    HAVING max(invoice_date) < anchor_month
)
SELECT *, 'added' AS change FROM (FROM new_list EXCEPT FROM old_list)
UNION ALL
SELECT *, 'removed' FROM (FROM old_list EXCEPT FROM new_list)
