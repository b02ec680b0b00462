WITH priced AS (FROM {{current_products}} WHERE price IS NOT NULL)
SELECT p.id, p.keyword, p.price, r.id AS rival_id, r.price AS rival_price, r.price::BIGINT - p.price AS price_gap
FROM priced p LEFT JOIN priced r ON r.keyword = p.keyword AND r.fk_brand_id != p.fk_brand_id
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY abs(price_gap), r.price, r.id) = 1
