-- Which ids new products get doesn't matter, so their code stands in for the id.
WITH listings AS MATERIALIZED {{typed_listings}}, products AS (
    SELECT id::VARCHAR AS id, sku_id, keyword, product, created, fk_brand_id FROM skus
    UNION ALL SELECT 'new ' || sku_id, sku_id, keyword, product, created, NULL FROM {{added_skus}}
), product_ratings AS (
    SELECT coalesce(fk_sku_id::VARCHAR, 'new ' || sku_id) AS fk_sku_id, ratings FROM {{merged_ratings}}
), product_prices AS (
    SELECT coalesce(fk_sku_id::VARCHAR, 'new ' || sku_id) AS fk_sku_id, price FROM {{merged_prices}}
)
SELECT * EXCLUDE (fk_brand_id) FROM {{product_shares}}
