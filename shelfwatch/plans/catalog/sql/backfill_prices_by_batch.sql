WITH records AS (FROM raw_listings), listings AS MATERIALIZED {{valid_listings}}, codes AS (
    SELECT sku_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
           arg_max(price, (batch_id, created, price)) AS last_price
    FROM listings
    GROUP BY sku_id
)
SELECT sku_id, coalesce(last_price, price) AS price, created,
       if(last_batch_id IS NULL, updated, TIMESTAMP '2025-07-01') AS updated, last_batch_id
FROM sku_prices LEFT JOIN codes USING (sku_id)
UNION ALL
SELECT sku_id, if(last_batch_id > batch_id, last_price, price), created,
       if(last_batch_id > batch_id, TIMESTAMP '2025-07-01', created), last_batch_id
FROM (SELECT DISTINCT sku_id, batch_id, price, created FROM listings ANTI JOIN sku_prices USING (sku_id))
JOIN codes USING (sku_id)
WHERE batch_id = first_batch_id
