-- The accounts at one clinic whose names are at most one code point apart, by comparing all pairs.
WITH accounts AS (
    SELECT customer_tk, clinic_tk, trim(lower(name), ' ') AS text FROM d_customer
),
names AS (
    SELECT *, [left(text, cut - 1) || substr(text, cut + 1) FOR cut IN generate_series(1, length(text))] AS shortened
    FROM accounts
    WHERE text <> ''
)
SELECT one.customer_tk, other.customer_tk AS other_customer_tk, clinic_tk, (one.text <> other.text)::INT AS distance
FROM names one
JOIN names other USING (clinic_tk)
WHERE one.customer_tk < other.customer_tk AND abs(length(one.text) - length(other.text)) <= 1 AND (
    list_contains(one.shortened, other.text)
    OR list_contains(other.shortened, one.text)
    OR list_bool_or([one.shortened[cut] = other.shortened[cut] FOR cut IN generate_series(1, length(one.text))])
)
