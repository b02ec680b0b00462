SELECT id, sku_id, created, historical_price AS price,
       median(historical_price::DOUBLE) OVER (PARTITION BY sku_id) AS median_price, price / median_price AS ratio
FROM sku_history
QUALIFY count(*) OVER (PARTITION BY sku_id) >= 5 AND median_price > 0
    AND (price > 3 * median_price OR 3 * price::BIGINT < median_price)
