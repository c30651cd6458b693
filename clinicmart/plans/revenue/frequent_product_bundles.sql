-- The sets of two to four products in at least 5 baskets and at least 0.05% of all baskets.
WITH contents AS (
    SELECT DISTINCT visit_id, product_tk FROM f_sales WHERE visit_id IS NOT NULL AND product_tk IS NOT NULL
),
threshold AS (
    SELECT count(DISTINCT visit_id) AS baskets, greatest(5, 0.0005 * baskets) AS needed FROM contents
),
singles AS (
    SELECT visit_id, [product_tk] AS bundle FROM contents
),
pairs AS (
    SELECT visit_id, list_append(singles.bundle, product_tk) AS bundle
    FROM singles
    JOIN contents USING (visit_id)
    WHERE product_tk > singles.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY singles.bundle, product_tk) >= (SELECT needed FROM threshold)
),
triples AS (
    SELECT visit_id, list_append(pairs.bundle, product_tk) AS bundle
    FROM pairs
    JOIN contents USING (visit_id)
    WHERE product_tk > pairs.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY pairs.bundle, product_tk) >= (SELECT needed FROM threshold)
),
quadruples AS (
    SELECT visit_id, list_append(triples.bundle, product_tk) AS bundle
    FROM triples
    JOIN contents USING (visit_id)
    WHERE product_tk > triples.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY triples.bundle, product_tk) >= (SELECT needed FROM threshold)
)
SELECT array_to_string(bundle, ',') AS products, len(bundle)::INT AS bundle_size, count(*) AS visits,
       count(*) / (SELECT baskets FROM threshold) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY bundle
