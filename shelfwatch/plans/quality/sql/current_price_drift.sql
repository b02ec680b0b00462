SELECT p.id, sku_id, price, updated, historical_price AS history_price, h.created AS history_created
FROM sku_prices p
LEFT JOIN (SELECT DISTINCT ON (sku_id) * FROM sku_history ORDER BY created DESC, id DESC) h USING (sku_id)
WHERE price IS DISTINCT FROM historical_price
