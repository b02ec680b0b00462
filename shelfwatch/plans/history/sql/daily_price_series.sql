WITH days AS (
    SELECT sku_id, unnest(generate_series(min(created)::DATE, max(created)::DATE, INTERVAL 1 DAY))::DATE AS price_date
    FROM sku_history
    GROUP BY sku_id
)
SELECT days.sku_id, price_date, price, (price_date - created::DATE)::INTEGER AS age_days
FROM days ASOF JOIN {{observations}} o ON o.sku_id = days.sku_id AND o.created < price_date + INTERVAL 1 DAY
