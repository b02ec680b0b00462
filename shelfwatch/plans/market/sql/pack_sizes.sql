-- The unit and quantity of each distinct base_size of the relation `sized` that has them.
WITH parsed AS (
    SELECT DISTINCT base_size, regexp_extract(
               regexp_replace(lower(base_size), '[\x00-\x20\x{a0}]', '', 'g'),
               '(?:([0-9]+)x)?([0-9]+(?:[.,][0-9]+)?)(kg|g|ml|cl|l)$', ['count', 'amount', 'unit']
           ) AS pack
    FROM sized
)
SELECT base_size, if(pack.unit IN ('g', 'kg'), 'kg', 'l') AS base_unit,
       coalesce(TRY_CAST(pack.count AS DOUBLE), 1) * TRY_CAST(replace(pack.amount, ',', '.') AS DOUBLE)
       / CASE pack.unit WHEN 'g' THEN 1000 WHEN 'ml' THEN 1000 WHEN 'cl' THEN 100 ELSE 1 END AS quantity
FROM parsed
WHERE quantity > 0
