-- An interruption leaves no trace, so these are the counts after one whole load.
WITH listings AS MATERIALIZED {{typed_listings}}, final_rows (sku_id, table_name, updated) AS (
    SELECT sku_id, 'sku_prices', updated FROM {{merged_prices}}
    UNION ALL SELECT sku_id, 'sku_ratings', NULL FROM {{merged_ratings}}
    UNION ALL SELECT sku_id, 'skus', NULL FROM skus
    UNION ALL SELECT sku_id, 'skus', NULL FROM {{added_skus}}
    UNION ALL SELECT sku_id, 'sku_history', NULL FROM sku_history
    UNION ALL SELECT sku_id, 'sku_history', NULL FROM listings
)
SELECT sku_id,
       count(*) FILTER (table_name = 'skus') AS sku_rows,
       count(*) FILTER (table_name = 'sku_prices') AS price_rows,
       count(*) FILTER (table_name = 'sku_ratings') AS rating_rows,
       count(*) FILTER (table_name = 'sku_history') AS history_rows,
       count(*) FILTER (updated = TIMESTAMP '2025-07-01') AS updated_price_rows
FROM final_rows
GROUP BY sku_id
