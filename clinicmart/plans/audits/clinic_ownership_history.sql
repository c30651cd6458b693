-- Each run of a clinic's trading days, up to 2025-06-15, on which one practice had most of its lines.
WITH days AS (
    SELECT clinic_tk, date_field AS day, practice_tk, sum(count(*)) OVER (PARTITION BY clinic_tk, date_field) AS lines
    FROM f_sales
    JOIN d_date ON date_tk = invoice_date_tk
    SEMI JOIN d_clinic USING (clinic_tk)
    SEMI JOIN d_practice USING (practice_tk)
    WHERE date_field <= DATE '2025-06-15'
    GROUP BY clinic_tk, date_field, practice_tk
    QUALIFY row_number() OVER (PARTITION BY clinic_tk, date_field ORDER BY count(*) DESC, practice_tk) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY clinic_tk ORDER BY day)
            - row_number() OVER (PARTITION BY clinic_tk, practice_tk ORDER BY day) AS run
    FROM days
),
versions AS (
    SELECT clinic_tk, practice_tk, min(day) AS valid_from, sum(lines)::BIGINT AS line_count
    FROM runs
    GROUP BY clinic_tk, practice_tk, run
)
SELECT clinic_tk, (row_number() OVER succession)::INT AS version_no, versions.practice_tk, valid_from,
       lead(valid_from) OVER succession - 1 AS valid_to, line_count,
       versions.practice_tk IS NOT DISTINCT FROM d_clinic.practice_tk AS present_owner
FROM versions
JOIN d_clinic USING (clinic_tk)
WINDOW succession AS (PARTITION BY clinic_tk ORDER BY valid_from)
