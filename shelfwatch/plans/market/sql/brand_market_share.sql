WITH rolled_up AS (
    SELECT keyword, coalesce(brands.brand, 'Not Found') AS brand, count(DISTINCT sku_id) AS sku_count,
           sum(revenue_index)::BIGINT AS revenue_index
    FROM {{stored_product_shares}} LEFT JOIN brands ON brands.id = fk_brand_id
    GROUP BY ALL
)
SELECT *, revenue_index / nullif(sum(revenue_index) OVER (PARTITION BY keyword), 0) * 100 AS proportion,
       rank() OVER (PARTITION BY keyword ORDER BY revenue_index DESC)::INTEGER AS share_rank
FROM rolled_up
