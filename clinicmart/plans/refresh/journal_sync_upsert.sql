-- The rows of each journal line's latest sync, without copies.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
)
SELECT DISTINCT * FROM journal
QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
