-- The invoices of each practice by whether the ledgers booked what was sold.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
),
current_lines AS (
    SELECT DISTINCT * FROM journal
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
),
sales AS (
    SELECT visit_id, min(practice_tk) AS practice_tk, coalesce(sum(unit_sale + fixed_sale), 0) AS sold
    FROM f_sales
    WHERE visit_id IS NOT NULL
    GROUP BY ALL
),
bookings AS (
    SELECT invoice_no, coalesce(sum(-amount), 0) AS booked
    FROM current_lines
    WHERE invoice_no IS NOT NULL AND upper(account_type) = 'REVENUE'
    GROUP BY ALL
)
SELECT practice_tk,
       CASE WHEN bookings.booked IS NULL THEN 'not_booked' WHEN sales.sold IS NULL THEN 'no_sale'
            WHEN sales.sold = bookings.booked THEN 'matched' ELSE 'differs' END AS outcome,
       count(*) AS invoices,
       coalesce(sum(sales.sold), 0)::DECIMAL(23, 2) AS sold,
       coalesce(sum(bookings.booked), 0)::DECIMAL(23, 2) AS booked
FROM sales
FULL JOIN bookings ON visit_id = invoice_no
GROUP BY ALL
