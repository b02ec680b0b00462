SELECT id AS removed_id, sku_id, kept_id,
       (SELECT count(*) FROM sku_prices WHERE fk_sku_id = s.id) AS prices_moved,
       (SELECT count(*) FROM sku_ratings WHERE fk_sku_id = s.id) AS ratings_moved,
       (SELECT count(*) FROM sku_history WHERE fk_sku_id = s.id) AS history_moved
FROM (SELECT id, sku_id, min(id) OVER (PARTITION BY sku_id) AS kept_id FROM skus) s
WHERE id != kept_id
