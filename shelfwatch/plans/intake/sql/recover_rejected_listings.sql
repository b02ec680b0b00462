WITH rejected AS MATERIALIZED {{rejected_listings}}, links AS (
    SELECT nullif(split_part(url, '?', 1), '') AS link, min(sku_id) AS code
    FROM skus GROUP BY link HAVING count(DISTINCT sku_id) = 1
), coded AS (
    SELECT r.* REPLACE (coalesce(sku_id, code) AS sku_id)
    FROM rejected r LEFT JOIN links ON link = split_part(url, '?', 1)
), records AS (
    SELECT c.* EXCLUDE (reason) REPLACE (
               coalesce(c.product, s.product) AS product, coalesce(c.url, s.url) AS url,
               coalesce(c.img_url, s.img_url) AS img_url
           ), reason AS first_reason
    FROM coded c LEFT JOIN (SELECT DISTINCT ON (sku_id) * FROM skus ORDER BY id) s ON s.sku_id = c.sku_id
)
SELECT batch_id, first_reason AS reason, c.reason AS remaining_reason, sku_id, product, url, img_url,
       if(c.reason IS NULL, typed_price, NULL) AS price, if(c.reason IS NULL, typed_ratings, NULL) AS ratings,
       if(c.reason IS NULL, created, NULL) AS created
FROM {{checked_records}} c
