WITH earlier AS (
    SELECT keyword, sku_id, sum(proportion) AS share FROM {{market_share_report}} GROUP BY ALL
), later AS (
    SELECT keyword, sku_id, sum(proportion) AS share FROM {{refresh_market_share}} GROUP BY ALL
)
SELECT keyword, sku_id, earlier.sku_id IS NULL AS is_new,
       coalesce(earlier.share, 0) AS previous_proportion, coalesce(later.share, 0) AS proportion,
       proportion - previous_proportion AS change_points
FROM earlier FULL JOIN later USING (keyword, sku_id)
