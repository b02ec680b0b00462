-- sku_ratings after loading the relation `listings`. Ids that the load hands out are null.
SELECT id, r.sku_id,
       if(l.sku_id IS NULL, r.ratings, l.ratings) AS ratings,
       if(l.sku_id IS NULL, r.stars, l.stars) AS stars, created,
       if(l.sku_id IS NULL, updated, TIMESTAMP '2025-07-01') AS updated, fk_sku_id,
       if(l.sku_id IS NULL, 'kept', 'updated') AS outcome
FROM sku_ratings r LEFT JOIN {{latest_values}} l ON l.sku_id = r.sku_id
UNION ALL
SELECT NULL, sku_id, ratings, if(ratings IS NULL, NULL, stars), created, created,
       (SELECT min(id) FROM skus WHERE skus.sku_id = new.sku_id), 'inserted'
FROM (SELECT DISTINCT sku_id, ratings, stars, created FROM listings ANTI JOIN sku_ratings USING (sku_id)) new
