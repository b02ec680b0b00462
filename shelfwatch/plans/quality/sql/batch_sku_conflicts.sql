WITH records AS (FROM raw_listings)
SELECT batch_id, sku_id, count(*) AS listing_count, count(DISTINCT brand) AS brand_count,
       count(DISTINCT product) AS product_count, count(DISTINCT price) AS price_count,
       min(price) AS min_price, max(price) AS max_price
FROM {{valid_listings}}
GROUP BY batch_id, sku_id
HAVING brand_count > 1 OR product_count > 1 OR price_count > 1
