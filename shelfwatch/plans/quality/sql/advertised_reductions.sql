WITH elements AS MATERIALIZED {{page_elements}}, amounts AS (
    SELECT *, TRY_CAST(regexp_replace(text, '[^0-9]', '', 'g') AS INTEGER) AS digits FROM elements WHERE tag = 'p'
), cards AS (
    SELECT a.page_id, regexp_extract_all(a.start_tag, ' id="([^"]*)"', 1)[1] AS sku_id,
           arg_min_null(digits, p.place) FILTER (contains(p.path, 'product-price__amount--main')) AS price,
           arg_min_null(digits, p.place) FILTER (contains(p.path, 'product-price__amount--old')) AS old_price
    FROM elements a JOIN amounts p ON p.page_id = a.page_id AND p.place BETWEEN a.place AND a.stop
    WHERE a.tag = 'article' AND regexp_matches(a.path, '<li [^>]*[" ]product-grid-item[" ]')
    GROUP BY a.page_id, a.place, a.start_tag
), claims AS (
    SELECT sku_id, price, old_price, count(*) AS cards, min(run_time) AS first_shown
    FROM cards JOIN result_pages USING (page_id)
    WHERE sku_id IS NOT NULL AND price IS NOT NULL AND old_price IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT arg_max(historical_price, (created, id)) FROM sku_history
        WHERE sku_id = c.sku_id AND created < first_shown AND created NOT IN (SELECT run_time FROM result_pages)
    ) AS history_price
    FROM claims c
)
SELECT *,
       CASE WHEN history_price IS NULL THEN 'unknown'
            WHEN price >= history_price THEN 'no_reduction'
            WHEN old_price > history_price THEN 'overstated'
            ELSE 'real'
       END AS verdict
FROM compared
