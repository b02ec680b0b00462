SELECT keyword, created::DATE AS scrape_date, count(*) AS listing_count, count(ratings) AS rated_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, max(created) AS last_run
FROM {{typed_listings}}
GROUP BY ALL
