-- The price and rating of each code's latest row in the relation `listings`.
SELECT sku_id, price, ratings, if(ratings IS NULL, NULL, stars) AS stars
FROM listings
QUALIFY row_number() OVER (
    PARTITION BY sku_id ORDER BY created DESC, price DESC, ratings DESC NULLS LAST, listings.stars DESC NULLS LAST
) = 1
