WITH monthly AS (
    SELECT keyword, fk_sku_id, date_trunc('month', h.created) AS month,
           arg_max(historical_price, (h.created, h.id)) AS price
    FROM sku_history h JOIN skus ON skus.id = h.fk_sku_id
    WHERE historical_price > 0
    GROUP BY ALL
), links AS (
    SELECT now.keyword, strftime(now.month, '%Y_%m') AS year_month, count(before.price) AS matched_products,
           coalesce(geomean(now.price / before.price), 1) AS price_link
    FROM monthly now
    LEFT JOIN monthly before ON before.fk_sku_id = now.fk_sku_id AND before.month + INTERVAL 1 MONTH = now.month
    GROUP BY 1, 2
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY keyword ORDER BY year_month) AS price_index
FROM links
