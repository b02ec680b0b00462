SELECT sku_id, count(*) AS listing_count,
       sku_id IN (SELECT sku_id FROM skus) AS in_skus,
       sku_id IN (SELECT sku_id FROM sku_prices) AS in_prices,
       sku_id IN (SELECT sku_id FROM sku_ratings) AS in_ratings
FROM {{typed_listings}}
GROUP BY sku_id
