-- Every scraped record with its converted values and the first reason to reject it. Reads the relation `records`.
SELECT *,
       CASE WHEN keyword IS NULL THEN 'missing_keyword'
            WHEN sku_id IS NULL THEN 'missing_sku_id'
            WHEN brand IS NULL THEN 'missing_brand'
            WHEN product IS NULL THEN 'missing_product'
            WHEN price IS NULL THEN 'missing_price'
            WHEN create_time IS NULL THEN 'missing_create_time'
            WHEN url IS NULL THEN 'missing_url'
            WHEN img_url IS NULL THEN 'missing_img_url'
            WHEN data_source IS NULL THEN 'missing_data_source'
            WHEN typed_price IS NULL THEN 'bad_price'
            WHEN ratings IS NOT NULL AND typed_ratings IS NULL THEN 'bad_ratings'
            WHEN strftime(created, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM create_time OR year(created) < 1
                THEN 'bad_create_time'
       END AS reason
FROM (
    SELECT *,
           TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS typed_price,
           CASE WHEN regexp_full_match(ratings, '[+-]?[0-9]+') THEN TRY_CAST(ratings AS INTEGER) END AS typed_ratings,
           try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS created
    FROM records
)
