-- Market shares from the relations `products`, `product_ratings` and `product_prices`.
WITH kept AS (
    SELECT keyword, s.sku_id, product, coalesce(r.ratings, 0) AS ratings, price, fk_brand_id
    FROM products s
    JOIN product_ratings r ON r.fk_sku_id = s.id
    JOIN product_prices p ON p.fk_sku_id = s.id
    QUALIFY row_number() OVER (
        PARTITION BY s.sku_id, price ORDER BY s.created DESC, keyword, product, coalesce(r.ratings, 0) DESC, s.id
    ) = 1
)
SELECT *, ratings::BIGINT * price AS revenue_index,
       sum(ratings::BIGINT * price) OVER (PARTITION BY keyword)::BIGINT AS total_revenue,
       revenue_index / nullif(total_revenue, 0) * 100 AS proportion,
       TIMESTAMP '2025-07-01' AS created
FROM kept
