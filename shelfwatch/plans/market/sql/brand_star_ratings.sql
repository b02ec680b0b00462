WITH scored AS (
    SELECT coalesce(brand, 'Not Found') AS brand, ratings,
           TRY_CAST(replace(regexp_extract(stars, '^([0-9]([.,][0-9]+)?)/5$', 1), ',', '.') AS DOUBLE) AS score,
           ratings > 0 AND score <= 5 AS rated
    FROM {{current_products}}
)
SELECT brand, count(*) AS product_count, count(*) FILTER (rated) AS rated_products,
       coalesce(sum(ratings) FILTER (rated), 0)::BIGINT AS review_count,
       avg(score) FILTER (rated) AS mean_stars,
       sum(score * ratings) FILTER (rated) / review_count AS weighted_stars
FROM scored
GROUP BY brand
