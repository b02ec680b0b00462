WITH records AS MATERIALIZED {{landed_records}}
SELECT batch_id, line_no,
       CASE WHEN is_blank THEN 'blank'
            WHEN NOT is_object THEN 'corrupt'
            WHEN created IS NULL THEN 'invalid'
            ELSE 'valid'
       END AS status,
       keyword, sku_id, brand, product, price, ratings, stars, year_month, created,
       url, img_url, base_size, data_source
FROM (SELECT batch_id, line_no, is_blank, is_object FROM records)
LEFT JOIN {{valid_listings}} USING (batch_id, line_no, is_blank, is_object)
