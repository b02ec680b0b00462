WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY created)
              - row_number() OVER (PARTITION BY sku_id, price ORDER BY created) AS stretch
    FROM {{observations}}
)
SELECT sku_id, min(created) AS valid_from,
       lead(min(created)) OVER (PARTITION BY sku_id ORDER BY min(created)) AS valid_to,
       max(created) AS last_seen, price, count(*) AS observations
FROM marked
GROUP BY sku_id, price, stretch
