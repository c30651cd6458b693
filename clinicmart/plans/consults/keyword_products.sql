-- The sold product names that contain each keyword.
SELECT keyword, product_name, count(*) AS line_count
FROM f_sales
JOIN d_product USING (product_tk)
JOIN (VALUES ('consult'), ('dental')) keywords (keyword) ON contains(lower(product_name), keyword)
GROUP BY ALL
