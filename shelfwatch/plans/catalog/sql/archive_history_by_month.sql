SELECT strftime(created, '%Y_%m') AS year_month, sum(copies)::BIGINT AS rows_read, count(*) AS rows_kept,
       count(DISTINCT sku_id) AS sku_count, sum(historical_price)::BIGINT AS price_sum, max(kept_id) AS max_id
FROM (SELECT * EXCLUDE (id), min(id) AS kept_id, count(*) AS copies FROM sku_history GROUP BY ALL)
GROUP BY ALL
