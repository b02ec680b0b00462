SELECT keyword, brand, year_month, count(*) AS listing_count, count(ratings) AS rated_count,
       count(DISTINCT sku_id) AS sku_count, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM {{typed_listings}}
GROUP BY CUBE (keyword, brand, year_month)
HAVING count(*) > 0
