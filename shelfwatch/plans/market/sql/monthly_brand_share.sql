WITH closing AS (
    SELECT fk_sku_id, date_trunc('month', created) AS month,
           arg_max(coalesce(historical_ratings, 0)::BIGINT * historical_price, (created, id)) AS revenue
    FROM sku_history
    GROUP BY ALL
), rolled_up AS (
    SELECT keyword, coalesce(brands.brand, 'Not Found') AS brand, month,
           count(*) AS product_count, sum(revenue)::BIGINT AS revenue_index
    FROM closing JOIN skus ON skus.id = fk_sku_id LEFT JOIN brands ON brands.id = fk_brand_id
    GROUP BY ALL
), shares AS (
    SELECT *, revenue_index / nullif(sum(revenue_index) OVER (PARTITION BY keyword, month), 0) * 100 AS proportion
    FROM rolled_up
)
SELECT now.keyword, now.brand, strftime(now.month, '%Y_%m') AS year_month, now.product_count, now.revenue_index,
       now.proportion, before.proportion AS previous_proportion
FROM shares now
LEFT JOIN shares before
    ON before.keyword = now.keyword AND before.brand = now.brand AND before.month + INTERVAL 1 MONTH = now.month
