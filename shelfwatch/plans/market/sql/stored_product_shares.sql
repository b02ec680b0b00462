WITH products AS (FROM skus), product_ratings AS (FROM sku_ratings), product_prices AS (FROM sku_prices)
FROM {{product_shares}}
