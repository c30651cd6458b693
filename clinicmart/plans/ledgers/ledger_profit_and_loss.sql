-- The monthly profit and loss of each ledger and of all together.
WITH journal AS (
    SELECT 'journal_a' AS ledger, * FROM journal_a
    UNION ALL BY NAME SELECT 'journal_b' AS ledger, * FROM journal_b
    UNION ALL BY NAME SELECT 'journal_c' AS ledger, * FROM journal_c
),
current_lines AS (
    SELECT DISTINCT * FROM journal
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY ledger, journal_line_id)
),
booked AS (
    SELECT ledger, date_trunc('month', journal_date)::DATE AS month_start, upper(account_type) AS kind, amount
    FROM current_lines
    WHERE journal_date IS NOT NULL AND amount IS NOT NULL AND kind IN ('REVENUE', 'COST', 'EXPENSE')
)
SELECT ledger, month_start,
       coalesce(sum(-amount) FILTER (kind = 'REVENUE'), 0)::DECIMAL(23, 2) AS income,
       coalesce(sum(amount) FILTER (kind = 'COST'), 0)::DECIMAL(23, 2) AS direct_costs,
       coalesce(sum(amount) FILTER (kind = 'EXPENSE'), 0)::DECIMAL(23, 2) AS expenses,
       sum(-amount)::DECIMAL(23, 2) AS profit,
       (sum(sum(-amount)) OVER year_so_far)::DECIMAL(23, 2) AS profit_to_date
FROM (SELECT * FROM booked UNION ALL SELECT * REPLACE ('all' AS ledger) FROM booked)
GROUP BY ledger, month_start
WINDOW year_so_far AS (PARTITION BY ledger, year(month_start) ORDER BY month_start)
