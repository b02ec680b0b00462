WITH closing AS (
    SELECT keyword, fk_sku_id, date_trunc('month', h.created) AS month,
           historical_price::HUGEINT AS p, coalesce(historical_ratings, 0)::HUGEINT AS r
    FROM sku_history h JOIN skus s ON s.id = fk_sku_id
    QUALIFY row_number() OVER (PARTITION BY fk_sku_id, month ORDER BY h.created DESC, h.id DESC) = 1
), earlier AS (
    SELECT keyword, fk_sku_id, month + INTERVAL 1 MONTH AS month, p AS old_p, r AS old_r FROM closing
)
SELECT keyword, strftime(month, '%Y_%m') AS year_month,
       sum(old_r * old_p)::BIGINT AS previous_revenue, sum(r * p)::BIGINT AS total_revenue,
       coalesce(sum((p - old_p) * old_r), 0)::BIGINT AS price_effect,
       coalesce(sum((r - old_r) * p), 0)::BIGINT AS review_effect,
       coalesce(sum(r * p) FILTER (old_p IS NULL), 0)::BIGINT AS entry_effect,
       coalesce(-sum(old_r * old_p) FILTER (p IS NULL), 0)::BIGINT AS exit_effect
FROM closing FULL JOIN earlier USING (keyword, fk_sku_id, month)
GROUP BY keyword, month
HAVING count(p) > 0 AND count(old_p) > 0
