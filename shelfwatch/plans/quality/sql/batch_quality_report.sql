WITH records AS (SELECT *, raw_listings AS whole_row FROM raw_listings)
SELECT batch_id, count(*) AS row_count, count(reason) AS rejected_rows, count(reason) / count(*) AS rejected_share,
       count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (reason IS NULL AND ratings IS NULL) AS unrated_rows,
       count(*) FILTER (reason IS NULL AND brand = 'Not Found') AS unbranded_rows,
       count(DISTINCT sku_id) FILTER (reason IS NULL) AS sku_count
FROM {{checked_records}}
GROUP BY batch_id
