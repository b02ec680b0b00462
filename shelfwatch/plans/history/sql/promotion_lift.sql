WITH flagged AS (
    SELECT *, 10 * price::BIGINT <= 9 * median(price::DOUBLE) OVER (PARTITION BY sku_id) AS reduced
    FROM {{observations}}
    WHERE price > 0
), intervals AS (
    SELECT sku_id, reduced, lead(ratings::BIGINT) OVER code - ratings AS gain,
           (epoch_us(lead(created) OVER code) - epoch_us(created)) / 86400e6 AS days
    FROM flagged
    WHERE ratings IS NOT NULL
    WINDOW code AS (PARTITION BY sku_id ORDER BY created)
), codes AS (
    SELECT sku_id, sum(days) FILTER (reduced) AS promoted_days, sum(gain) FILTER (reduced) AS promoted_gain,
           sum(gain) FILTER (NOT reduced) / sum(days) FILTER (NOT reduced) AS usual_rate
    FROM intervals
    WHERE gain >= 0
    GROUP BY sku_id
    HAVING bool_or(reduced) AND bool_or(NOT reduced)
)
SELECT keyword, count(*) AS sku_count, sum(codes.promoted_days) AS promoted_days,
       sum(promoted_gain)::BIGINT AS promoted_reviews, sum(usual_rate * codes.promoted_days) AS expected_reviews,
       promoted_reviews / nullif(expected_reviews, 0) AS lift
FROM codes JOIN (SELECT sku_id, arg_min(keyword, id) AS keyword FROM skus GROUP BY sku_id) USING (sku_id)
GROUP BY keyword
