SELECT brand, sku_id, keyword, product, url, img_url, base_size, data_source, created
FROM {{typed_listings}}
QUALIFY row_number() OVER (
    PARTITION BY sku_id ORDER BY created, brand, keyword, product, url, img_url, base_size NULLS FIRST, data_source
) = 1
