WITH records AS (FROM raw_listings), times AS (
    SELECT batch_id, max(created) AS own,
           max(max(created)) OVER (PARTITION BY sku_id ORDER BY batch_id) AS newest
    FROM {{valid_listings}}
    GROUP BY sku_id, batch_id
)
SELECT batch_id, count(*) AS sku_count, count(*) FILTER (newest > own) AS overtaken_skus,
       max(date_sub('second', own, newest)) AS max_lag_seconds
FROM times
GROUP BY batch_id
HAVING overtaken_skus > 0
