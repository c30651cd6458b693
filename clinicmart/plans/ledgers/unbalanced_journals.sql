-- The journals whose current lines do not add up to zero or lack an amount.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
),
current_lines AS (
    SELECT DISTINCT * FROM journal
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
)
SELECT ledger, journal_id, min(journal_date) AS first_date, count(*) AS line_count,
       count(*) - count(amount) AS missing_amounts, coalesce(sum(amount), 0)::DECIMAL(23, 2) AS imbalance
FROM current_lines
GROUP BY ALL
HAVING imbalance <> 0 OR missing_amounts > 0
