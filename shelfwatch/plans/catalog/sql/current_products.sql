-- Every product row with its brand name and its most recently updated price and rating.
SELECT s.*, b.brand, p.price, p.updated AS price_updated, r.ratings, r.stars
FROM skus s
LEFT JOIN brands b ON b.id = s.fk_brand_id
LEFT JOIN (SELECT DISTINCT ON (fk_sku_id) * FROM sku_prices ORDER BY updated DESC, id DESC) p ON p.fk_sku_id = s.id
LEFT JOIN (SELECT DISTINCT ON (fk_sku_id) * FROM sku_ratings ORDER BY updated DESC, id DESC) r ON r.fk_sku_id = s.id
