WITH listings AS MATERIALIZED {{typed_listings}}
SELECT *,
       (SELECT greatest(count(*), 1) FROM skus WHERE sku_id = l.sku_id) AS sku_rows,
       (SELECT greatest(count(*), 1) FROM sku_prices WHERE sku_id = l.sku_id) AS price_rows,
       (SELECT greatest(count(*), 1) FROM sku_ratings WHERE sku_id = l.sku_id) AS rating_rows,
       (SELECT count(*) FROM sku_history WHERE sku_id = l.sku_id)
           + (SELECT count(*) FROM listings WHERE sku_id = l.sku_id) AS history_rows
FROM {{latest_values}} l
