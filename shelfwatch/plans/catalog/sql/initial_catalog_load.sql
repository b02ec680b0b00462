SELECT sku_id, e.brand, e.keyword, e.product, e.created,
       count(DISTINCT (l.price, l.created)) AS price_rows,
       count(DISTINCT (l.ratings, l.stars, l.created)) AS rating_rows,
       count(*) AS history_rows
FROM {{earliest_listings}} e JOIN {{typed_listings}} l USING (sku_id)
GROUP BY ALL
