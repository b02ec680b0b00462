SELECT l.sku_id, l.created, l.price, o.price AS previous_price, o.created AS previous_created,
       l.price / o.price AS ratio
FROM (SELECT DISTINCT sku_id, created, price FROM {{typed_listings}}) l
ASOF JOIN {{observations}} o ON o.sku_id = l.sku_id AND o.created <= l.created
WHERE o.price > 0 AND (l.price >= 2 * o.price::BIGINT OR 2 * l.price::BIGINT <= o.price)
