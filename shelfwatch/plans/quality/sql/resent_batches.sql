WITH batches AS (
    SELECT batch_id, count(*) AS row_count,
           list_sort(list([keyword, brand, sku_id, product, price, ratings, stars, create_time,
                           url, img_url, base_size, data_source])) AS content
    FROM raw_listings
    GROUP BY batch_id
)
SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS first_batch_id, row_count
FROM batches
QUALIFY batch_id > first_batch_id
