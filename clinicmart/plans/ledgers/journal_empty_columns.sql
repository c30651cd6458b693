-- How many rows of each ledger have a value in each column of any ledger.
WITH filled AS (
    SELECT 'journal_a' AS ledger, (SELECT count(*) FROM journal_a) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM journal_a) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'journal_b' AS ledger, (SELECT count(*) FROM journal_b) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM journal_b) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'journal_c' AS ledger, (SELECT count(*) FROM journal_c) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM journal_c) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
)
SELECT ledger, column_name, filled.filled_rows IS NOT NULL AS present, row_count,
       coalesce(filled.filled_rows, 0) AS filled_rows, kept
FROM (SELECT DISTINCT ledger, row_count FROM filled)
JOIN (SELECT column_name, max(filled_rows) > 0 AS kept FROM filled GROUP BY ALL) ON true
LEFT JOIN filled USING (ledger, row_count, column_name)
