WITH tiled AS (
    SELECT *, ntile(4) OVER (
               PARTITION BY product, created
               ORDER BY price, sku_id, keyword, brand, ratings NULLS FIRST, stars NULLS FIRST,
                        url, img_url, base_size NULLS FIRST, data_source
           )::INTEGER AS quartile
    FROM {{typed_listings}}
), ranged AS (
    SELECT *, min(price) OVER w || ' - ' || max(price) OVER w AS price_range,
           count(*) OVER w AS total_products_in_range
    FROM tiled
    WINDOW w AS (PARTITION BY quartile)
)
SELECT *, avg(price) OVER (PARTITION BY price_range) AS average_price_in_range
FROM ranged
