WITH monthly AS (
    SELECT sku_id, strftime(created, '%Y_%m') AS year_month, historical_ratings AS ratings, historical_price AS price
    FROM sku_history
    WHERE historical_ratings IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id, year_month ORDER BY created DESC, id DESC) = 1
)
SELECT *, lag(year_month) OVER w AS previous_month,
       if(previous_month IS NULL, NULL, greatest(ratings::BIGINT - lag(ratings) OVER w, 0)) AS new_reviews,
       new_reviews * price AS revenue_gain
FROM monthly
WINDOW w AS (PARTITION BY sku_id ORDER BY year_month)
