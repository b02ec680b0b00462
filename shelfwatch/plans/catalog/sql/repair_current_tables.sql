WITH h AS (
    SELECT DISTINCT ON (sku_id) sku_id, id, historical_price AS price, historical_ratings AS ratings,
           if(historical_ratings IS NULL, NULL, historical_stars) AS stars
    FROM sku_history ORDER BY created DESC, id DESC
), p AS (
    SELECT DISTINCT ON (sku_id) *, count(*) OVER (PARTITION BY sku_id) - 1 AS removed
    FROM sku_prices ORDER BY updated DESC, id DESC
), r AS (
    SELECT DISTINCT ON (sku_id) *, count(*) OVER (PARTITION BY sku_id) - 1 AS removed
    FROM sku_ratings ORDER BY updated DESC, id DESC
)
SELECT sku_id, if(h.id IS NULL, p.price, h.price) AS price,
       if(h.id IS NULL, r.ratings, h.ratings) AS ratings, if(h.id IS NULL, r.stars, h.stars) AS stars,
       CASE WHEN p.id IS NULL THEN if(h.id IS NULL, NULL, 'inserted')
            WHEN h.id IS NULL OR h.price = p.price THEN 'kept'
            ELSE 'corrected'
       END AS price_outcome,
       CASE WHEN r.id IS NULL THEN if(h.id IS NULL, NULL, 'inserted')
            WHEN h.id IS NULL OR h.ratings IS NOT DISTINCT FROM r.ratings AND h.stars IS NOT DISTINCT FROM r.stars
                THEN 'kept'
            ELSE 'corrected'
       END AS rating_outcome,
       coalesce(p.removed, 0) + coalesce(r.removed, 0) AS rows_removed
FROM h FULL JOIN p USING (sku_id) FULL JOIN r USING (sku_id)
