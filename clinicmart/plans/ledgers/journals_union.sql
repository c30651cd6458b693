-- All ledgers stacked by column name, given that note is their only empty column.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
)
SELECT * EXCLUDE (ledger, note) FROM journal
