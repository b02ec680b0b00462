WITH sightings AS MATERIALIZED (
    SELECT keyword, brand, sku_id, created, max(price) AS price FROM {{typed_listings}} GROUP BY ALL
), grid AS (
    SELECT *, count(price) OVER code AS times_seen,
           lag(created) OVER code AS before_at, lag(price) OVER code AS before_price,
           lead(created) OVER code AS after_at, lead(price) OVER code AS after_price
    FROM (SELECT DISTINCT keyword, brand, sku_id FROM sightings)
    JOIN (SELECT DISTINCT keyword, brand, created FROM sightings) USING (keyword, brand)
    LEFT JOIN sightings USING (keyword, brand, sku_id, created)
    WINDOW code AS (PARTITION BY keyword, brand, sku_id ORDER BY created)
)
SELECT keyword, brand, sku_id, min(created) AS first_missed, count(*) AS missed_visits,
       min(before_at) AS last_seen, max(before_price) AS last_price,
       arg_max_null(after_at, created) AS back_at, max(after_price) AS back_price
FROM grid
WHERE price IS NULL AND times_seen > 0
GROUP BY keyword, brand, sku_id, times_seen
