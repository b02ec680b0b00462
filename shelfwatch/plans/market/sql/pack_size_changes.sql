WITH listed AS (
    FROM {{typed_listings}}
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY created DESC, price DESC, base_size DESC NULLS LAST) = 1
), sized AS (
    SELECT base_size FROM skus UNION SELECT base_size FROM listed
), changed AS (
    SELECT id, sku_id, s.product, l.created AS listed_at, old.base_unit,
           old.quantity AS stored_quantity, new.quantity AS listed_quantity,
           s.price AS stored_price, l.price AS listed_price,
           (new.quantity - old.quantity) / old.quantity * 100 AS quantity_change_percent,
           (l.price / new.quantity) / (nullif(s.price, 0) / old.quantity) AS factor,
           coalesce(factor > 10 OR factor > 0 AND factor < 0.1, false) AS differ
    FROM {{current_products}} s
    JOIN listed l USING (sku_id)
    JOIN {{pack_sizes}} old ON old.base_size = s.base_size
    JOIN {{pack_sizes}} new ON new.base_size = l.base_size AND new.base_unit = old.base_unit
    WHERE s.price IS NOT NULL AND l.created > s.created AND abs(new.quantity / old.quantity - 1) > 1e-9
)
SELECT * EXCLUDE (factor, differ), if(differ, NULL, (factor - 1) * 100) AS unit_price_change_percent,
       differ AS price_units_differ
FROM changed
