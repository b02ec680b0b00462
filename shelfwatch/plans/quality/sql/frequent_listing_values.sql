SELECT column_name, column_value, count(*) AS count_estimate
FROM raw_listings UNPIVOT (column_value FOR column_name IN (sku_id, brand, img_url))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_listings)
