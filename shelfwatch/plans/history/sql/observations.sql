-- Per code and moment, the history row that was loaded last.
SELECT sku_id, created, historical_price AS price, historical_ratings AS ratings
FROM sku_history
QUALIFY row_number() OVER (PARTITION BY sku_id, created ORDER BY id DESC) = 1
