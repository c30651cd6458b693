-- The lowest account, and the number of accounts, that each account can reach through links.
WITH RECURSIVE keepers AS (
    SELECT DISTINCT customer_tk, patient_tk
    FROM f_sales
    SEMI JOIN d_customer USING (customer_tk)
    SEMI JOIN d_patient USING (patient_tk)
),
links AS (
    SELECT one.customer_tk AS origin, other.customer_tk AS destination
    FROM keepers one JOIN keepers other USING (patient_tk)
    UNION
    SELECT one.customer_tk, other.customer_tk
    FROM d_customer one JOIN d_customer other USING (customer_id)
    WHERE customer_id <> ''
),
reach AS (
    SELECT customer_tk, customer_tk AS relative FROM d_customer
    UNION
    SELECT customer_tk, destination FROM reach JOIN links ON origin = relative
)
SELECT customer_tk, min(relative) AS household_tk, count(*) AS household_size FROM reach GROUP BY ALL
