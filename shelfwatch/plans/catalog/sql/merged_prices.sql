-- sku_prices after loading the relation `listings`. Ids that the load hands out are null.
SELECT id, p.sku_id, coalesce(l.price, p.price) AS price, created,
       if(l.sku_id IS NULL, updated, TIMESTAMP '2025-07-01') AS updated, fk_sku_id,
       if(l.sku_id IS NULL, 'kept', 'updated') AS outcome
FROM sku_prices p LEFT JOIN {{latest_values}} l ON l.sku_id = p.sku_id
UNION ALL
SELECT NULL, sku_id, price, created, created, (SELECT min(id) FROM skus WHERE skus.sku_id = new.sku_id), 'inserted'
FROM (SELECT DISTINCT sku_id, price, created FROM listings ANTI JOIN sku_prices USING (sku_id)) new
