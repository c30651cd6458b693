-- Dental revenue by the staff member who billed the customer's latest consult in the 14 days before it.
WITH lines AS (
    SELECT f_sales.*, date_field AS invoice_date, unit_sale + fixed_sale AS billed,
           contains(lower(product_name), 'consult') AS is_consult,
           contains(lower(product_name), 'dental') AS is_dental
    FROM f_sales
    LEFT JOIN d_date ON date_tk = invoice_date_tk
    LEFT JOIN d_product USING (product_tk)
    WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
credited AS (
    SELECT customer_tk, dental.invoice_date, consult.user_tk
    FROM lines dental
    JOIN lines consult USING (customer_tk)
    WHERE dental.is_dental AND consult.is_consult
      AND dental.invoice_date BETWEEN consult.invoice_date AND consult.invoice_date + 14
    QUALIFY row_number() OVER (
        PARTITION BY customer_tk, dental.invoice_date ORDER BY consult.invoice_date DESC, consult.user_tk NULLS LAST
    ) = 1
)
SELECT credited.user_tk, year(invoice_date)::INT AS sale_year, count(*) AS dental_lines,
       count(DISTINCT customer_tk) AS customers, coalesce(sum(billed), 0)::DECIMAL(23, 2) AS revenue
FROM lines
JOIN credited USING (customer_tk, invoice_date)
WHERE is_dental
GROUP BY ALL
