WITH names AS (
    SELECT DISTINCT product, list_distinct(regexp_extract_all(lower(product), '[^ \t-\r]+')) AS words FROM skus
), members AS (
    SELECT product, len(words) AS size, unnest(words) AS word FROM names
)
SELECT a.product AS product_a, b.product AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.word = b.word AND a.product < b.product
GROUP BY a.product, b.product, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
