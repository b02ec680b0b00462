WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS size
    FROM (SELECT DISTINCT keyword, sku_id FROM {{typed_listings}})
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.size AS skus_a, b.size AS skus_b,
       count(*) AS shared_skus, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.sku_id = b.sku_id AND a.keyword < b.keyword
GROUP BY 1, 2, 3, 4
