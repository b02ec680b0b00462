WITH ranked AS (
    SELECT *, row_number() OVER w AS place, sum(revenue_index) OVER w AS so_far,
           sum(revenue_index) OVER (PARTITION BY keyword) AS total
    FROM {{brand_market_share}}
    WINDOW w AS (PARTITION BY keyword ORDER BY revenue_index DESC, brand)
)
SELECT keyword, count(*) AS brand_count, sum(revenue_index)::BIGINT AS total_revenue,
       arg_min(brand, place) FILTER (total > 0) AS leader,
       sum(proportion) FILTER (total > 0 AND place <= 3) AS top_three_proportion,
       sum(proportion * proportion) FILTER (total > 0) AS hhi,
       min(place) FILTER (total > 0 AND 5 * so_far >= 4 * total) AS brands_for_80
FROM ranked
GROUP BY keyword
