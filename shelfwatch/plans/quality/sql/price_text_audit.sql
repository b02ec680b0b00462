WITH texts AS (
    SELECT price AS price_text, count(*) AS row_count,
           TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS digits_price,
           regexp_extract(regexp_replace(price, '[ \x{a0}\x{202f}]', '', 'g'), '^([0-9]+([.,][0-9]{1,2})?)€$', 1)
               AS amount
    FROM raw_listings
    WHERE price IS NOT NULL
    GROUP BY price
)
SELECT price_text, row_count, digits_price,
       if(digits_price IS NULL, NULL, (TRY_CAST(replace(amount, ',', '.') AS DECIMAL(14, 2)) * 100)::BIGINT) AS cents,
       CASE WHEN digits_price IS NULL THEN 'unreadable'
            WHEN amount = '' THEN 'not_plain'
            WHEN cents != digits_price THEN 'wrong_unit'
            ELSE 'ok'
       END AS verdict
FROM texts
