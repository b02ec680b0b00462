SELECT sku_id, created, price, count(*) OVER w AS prior_observations, min(price) OVER w AS prior_lowest,
       coalesce(price < prior_lowest, false) AS is_new_low
FROM {{observations}}
WINDOW w AS (
    PARTITION BY sku_id ORDER BY created RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
