WITH keys (table_name, key_value, id) AS (
    SELECT 'brands', brand, id FROM brands
    UNION ALL SELECT 'skus', sku_id, id FROM skus
    UNION ALL SELECT 'sku_prices', sku_id, id FROM sku_prices
    UNION ALL SELECT 'sku_ratings', sku_id, id FROM sku_ratings
)
SELECT table_name, key_value, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM keys
GROUP BY ALL
HAVING count(*) > 1
