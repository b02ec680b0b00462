WITH records AS (FROM raw_listings)
SELECT keyword, sku_id, brand, product, price, ratings, stars, year_month, created,
       url, img_url, base_size, data_source
FROM {{valid_listings}}
