WITH sized AS (FROM skus)
SELECT id, keyword, base_size, price, base_unit, quantity, price / quantity AS unit_price
FROM {{current_products}} LEFT JOIN {{pack_sizes}} USING (base_size)
