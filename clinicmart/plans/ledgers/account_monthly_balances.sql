-- The monthly debits, credits and closing balance of every account.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
),
current_lines AS (
    SELECT DISTINCT * FROM journal
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
)
SELECT ledger, account_code, month_start,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(23, 2) AS debits,
       coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(23, 2) AS credits,
       (sum(sum(amount)) OVER history)::DECIMAL(23, 2) AS closing_balance
FROM (SELECT *, date_trunc('month', journal_date)::DATE AS month_start FROM current_lines)
WHERE journal_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ledger, account_code, month_start
WINDOW history AS (PARTITION BY ledger, account_code ORDER BY month_start)
