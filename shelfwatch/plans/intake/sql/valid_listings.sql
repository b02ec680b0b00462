-- The valid rows of the relation `records`, typed, with whatever other columns it has.
SELECT * EXCLUDE (price, ratings, typed_price, typed_ratings, create_time, reason),
       typed_price AS price, typed_ratings AS ratings, strftime(created, '%Y_%m') AS year_month
FROM {{checked_records}}
WHERE reason IS NULL
