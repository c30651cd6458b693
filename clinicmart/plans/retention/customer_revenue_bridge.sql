-- Each clinic's revenue in every year before 2025 and the year before it, by who spent it.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    WHERE date_field IS NOT NULL
),
years AS (
    SELECT clinic_tk, customer_tk, customer_tk IS NOT NULL AS known, year(invoice_date) AS spent_in,
           coalesce(sum(billed), 0) AS spent
    FROM lines
    GROUP BY ALL
)
SELECT coalesce(later.clinic_tk, earlier.clinic_tk) AS clinic_tk,
       coalesce(later.spent_in, earlier.spent_in + 1)::INT AS sale_year,
       coalesce(sum(earlier.spent), 0)::DECIMAL(23, 2) AS prior_revenue,
       coalesce(sum(later.spent) FILTER (later.known AND earlier.spent IS NULL), 0)::DECIMAL(23, 2) AS gained,
       coalesce(sum(earlier.spent) FILTER (earlier.known AND later.spent IS NULL), 0)::DECIMAL(23, 2) AS lost,
       coalesce(sum(later.spent - earlier.spent) FILTER (later.known), 0)::DECIMAL(23, 2) AS retained_change,
       (coalesce(sum(later.spent) FILTER (NOT later.known), 0)
            - coalesce(sum(earlier.spent) FILTER (NOT earlier.known), 0))::DECIMAL(23, 2) AS unidentified_change,
       coalesce(sum(later.spent), 0)::DECIMAL(23, 2) AS revenue
FROM years earlier
FULL JOIN years later ON later.customer_tk IS NOT DISTINCT FROM earlier.customer_tk
                     AND later.spent_in = earlier.spent_in + 1
                     AND later.clinic_tk IS NOT DISTINCT FROM earlier.clinic_tk
WHERE sale_year < 2025
GROUP BY ALL
