-- The rows that a load appends to sku_history, without ids.
SELECT sku_id, price AS historical_price, ratings AS historical_ratings, stars AS historical_stars, created
FROM {{typed_listings}}
