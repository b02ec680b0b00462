WITH newest AS (
    SELECT keyword, sku_id, coalesce(l.ratings, 0) AS ratings, price
    FROM {{typed_listings}} l
    QUALIFY row_number() OVER (
        PARTITION BY keyword, sku_id ORDER BY created DESC, price DESC, l.ratings DESC NULLS LAST
    ) = 1
)
SELECT *, ratings::BIGINT * price AS revenue_index,
       sum(ratings::BIGINT * price) OVER (PARTITION BY keyword)::BIGINT AS total_revenue,
       revenue_index / nullif(total_revenue, 0) * 100 AS proportion
FROM newest
