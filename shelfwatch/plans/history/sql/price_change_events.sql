SELECT sku_id, created, price, lag(price) OVER w AS previous_price, lag(created) OVER w AS previous_created,
       (price::BIGINT - previous_price) / nullif(previous_price, 0) * 100 AS change_percent
FROM {{observations}}
WINDOW w AS (PARTITION BY sku_id ORDER BY created)
QUALIFY price != previous_price
