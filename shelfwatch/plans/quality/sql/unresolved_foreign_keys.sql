SELECT 'skus' AS table_name, id, sku_id, fk_brand_id AS missing_id
FROM skus WHERE fk_brand_id NOT IN (SELECT id FROM brands)
UNION ALL SELECT 'sku_prices', id, sku_id, fk_sku_id FROM sku_prices WHERE fk_sku_id NOT IN (SELECT id FROM skus)
UNION ALL SELECT 'sku_ratings', id, sku_id, fk_sku_id FROM sku_ratings WHERE fk_sku_id NOT IN (SELECT id FROM skus)
UNION ALL SELECT 'sku_history', id, sku_id, fk_sku_id FROM sku_history WHERE fk_sku_id NOT IN (SELECT id FROM skus)
