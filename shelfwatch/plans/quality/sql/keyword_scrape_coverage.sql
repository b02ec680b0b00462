WITH listings AS (
    SELECT *, date_sub('second', lag(created) OVER (PARTITION BY keyword ORDER BY created), created) AS gap
    FROM {{typed_listings}}
)
SELECT keyword, count(k.keyword) > 0 AS is_configured,
       count(DISTINCT created) AS run_count, count(DISTINCT sku_id) AS sku_count,
       min(created) AS first_run, max(created) AS last_run, nullif(max(gap), 0) AS longest_gap_seconds
FROM listings FULL JOIN search_keywords k USING (keyword)
GROUP BY ALL
