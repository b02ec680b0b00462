SELECT id, sku_id, keyword, product, base_size, brand, price, price_updated, ratings, stars
FROM {{current_products}}
