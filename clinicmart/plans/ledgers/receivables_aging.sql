-- The invoices with an open balance on the receivables account on 2025-06-15, by age.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
),
current_lines AS (
    SELECT DISTINCT * FROM journal
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
),
unpaid AS (
    SELECT ledger, invoice_no, DATE '2025-06-15' - min(journal_date) AS age, sum(amount) AS balance
    FROM current_lines
    WHERE account_code = '0110' AND invoice_no IS NOT NULL AND journal_date <= DATE '2025-06-15'
    GROUP BY ALL
    HAVING balance > 0
)
SELECT ledger,
       CASE WHEN age <= 30 THEN 0 WHEN age <= 60 THEN 31 WHEN age <= 90 THEN 61 WHEN age <= 365 THEN 91 ELSE 366
       END AS age_from_days,
       count(*) AS invoices, coalesce(sum(balance), 0)::DECIMAL(23, 2) AS owed
FROM unpaid
GROUP BY ALL
