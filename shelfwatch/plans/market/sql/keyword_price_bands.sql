WITH tiled AS (
    SELECT *, ntile(4) OVER (PARTITION BY keyword ORDER BY price, sku_id)::INTEGER AS quartile
    FROM {{market_share_report}}
)
SELECT keyword, quartile, min(price) || ' - ' || max(price) AS price_range, count(*) AS product_count,
       avg(price) AS average_price, sum(revenue_index)::BIGINT AS revenue_index,
       sum(revenue_index) / nullif(total_revenue, 0) * 100 AS proportion
FROM tiled
GROUP BY keyword, quartile, total_revenue
