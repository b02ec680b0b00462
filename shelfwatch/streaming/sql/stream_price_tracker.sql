SELECT sku_id, max(price) FILTER (age = 1) AS price, max(created) AS last_seen,
       max(price) FILTER (age = 2) AS previous_price, max(created) FILTER (age = 2) AS previous_seen,
       min(price) AS min_price, max(price) AS max_price, count(*) AS listing_count
FROM (SELECT *, dense_rank() OVER (PARTITION BY sku_id ORDER BY created DESC) AS age FROM {{typed_listings}})
GROUP BY sku_id
