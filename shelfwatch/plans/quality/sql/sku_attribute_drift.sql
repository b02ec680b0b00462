WITH newest AS (
    FROM (FROM {{typed_listings}} QUALIFY created = max(created) OVER (PARTITION BY sku_id))
    UNPIVOT INCLUDE NULLS (listed FOR column_name IN (product, url, img_url, base_size))
), stored AS (
    FROM skus UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (product, url, img_url, base_size))
)
SELECT id, column_name, sku_id, stored_value, min(listed) AS listed_value, newest.created AS listed_at
FROM stored JOIN newest USING (sku_id, column_name)
GROUP BY ALL
HAVING bool_and(listed IS DISTINCT FROM stored_value)
