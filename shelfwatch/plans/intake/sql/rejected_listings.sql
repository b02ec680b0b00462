WITH records AS (FROM raw_listings)
SELECT * EXCLUDE (typed_price, typed_ratings, created)
FROM {{checked_records}}
WHERE reason IS NOT NULL
