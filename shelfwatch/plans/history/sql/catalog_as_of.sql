SELECT sku_id, historical_price AS price, historical_ratings AS ratings,
       if(historical_ratings IS NULL, NULL, historical_stars) AS stars,
       created AS observed_at, min(created) OVER (PARTITION BY sku_id) AS first_seen
FROM sku_history
WHERE created <= TIMESTAMP '2025-01-15'
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY created DESC, id DESC) = 1
