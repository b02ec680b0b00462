SELECT DISTINCT sku_id, created, price, stored_price, (stored_price - price) / stored_price * 100 AS drop_percent
FROM {{typed_listings}}
JOIN (SELECT sku_id, arg_max(price, (updated, id)) AS stored_price FROM sku_prices GROUP BY sku_id) USING (sku_id)
WHERE price > 0 AND 5 * price::BIGINT <= 4 * stored_price::BIGINT
