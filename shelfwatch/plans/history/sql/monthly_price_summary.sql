SELECT sku_id, strftime(created, '%Y_%m') AS year_month, count(*) AS observations,
       arg_min(price, created) AS first_price, arg_max(price, created) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, median(price::DOUBLE) AS median_price
FROM {{observations}}
GROUP BY ALL
