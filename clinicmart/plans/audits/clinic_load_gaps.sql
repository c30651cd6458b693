-- The runs of days without a sale, up to 2025-06-15, that should have held at least ten visits.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE date_field <= DATE '2025-06-15'
),
trading AS (
    SELECT clinic_tk, invoice_date AS day, count(DISTINCT visit_id) AS visits
    FROM lines
    SEMI JOIN d_clinic USING (clinic_tk)
    GROUP BY ALL
),
calendar AS (
    SELECT clinic_tk, unnest(generate_series(min(trading.day), DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS day
    FROM trading
    GROUP BY clinic_tk
),
silent AS (
    SELECT clinic_tk, day, avg(coalesce(visits, 0)) OVER (PARTITION BY clinic_tk, dayofweek(day)) AS usual
    FROM calendar
    LEFT JOIN trading USING (clinic_tk, day)
    QUALIFY visits IS NULL
)
SELECT clinic_tk, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS silent_days,
       round(sum(usual), 6) AS expected_visits
FROM (SELECT *, day - (row_number() OVER (PARTITION BY clinic_tk ORDER BY day))::INT AS run FROM silent)
GROUP BY clinic_tk, run
HAVING expected_visits >= 10
