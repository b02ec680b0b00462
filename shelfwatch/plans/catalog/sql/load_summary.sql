-- How loading the relation `listings` changes each of the five tables.
WITH final_rows (table_name, outcome, value) AS (
    SELECT 'brands', 'kept', 0 FROM brands
    UNION ALL SELECT 'brands', 'inserted', 0 FROM (SELECT brand FROM listings EXCEPT SELECT brand FROM brands)
    UNION ALL SELECT 'skus', 'kept', 0 FROM skus
    UNION ALL SELECT 'skus', 'inserted', 0 FROM (SELECT sku_id FROM listings EXCEPT SELECT sku_id FROM skus)
    UNION ALL SELECT 'sku_prices', outcome, price FROM {{merged_prices}}
    UNION ALL SELECT 'sku_ratings', outcome, ratings FROM {{merged_ratings}}
    UNION ALL SELECT 'sku_history', 'kept', historical_price FROM sku_history
    UNION ALL SELECT 'sku_history', 'inserted', price FROM listings
)
SELECT table_name,
       count(*) FILTER (outcome != 'inserted') AS rows_before,
       count(*) FILTER (outcome = 'inserted') AS rows_inserted,
       count(*) FILTER (outcome = 'updated') AS rows_updated,
       count(outcome) AS rows_after,
       coalesce(sum(value), 0)::BIGINT AS value_sum
FROM unnest(['brands', 'skus', 'sku_prices', 'sku_ratings', 'sku_history']) names (table_name)
LEFT JOIN final_rows USING (table_name)
GROUP BY table_name
