WITH flagged AS (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY sku_id) AS usual_price,
           10 * price::BIGINT <= 9 * usual_price AS reduced,
           lead(created) OVER (PARTITION BY sku_id ORDER BY created) AS next_created
    FROM {{observations}}
    WHERE price > 0
), marked AS (
    SELECT *, count(*) FILTER (NOT reduced) OVER (PARTITION BY sku_id ORDER BY created) AS stretch FROM flagged
)
SELECT sku_id, min(created) AS started, max(created) AS last_seen, arg_max_null(next_created, created) AS ended,
       count(*) AS observations, min(price) AS lowest_price, usual_price
FROM marked
WHERE reduced
GROUP BY sku_id, usual_price, stretch
