WITH page_parts AS MATERIALIZED {{card_parts}}, articles AS (
    SELECT page_id, place, stop, row_number() OVER (PARTITION BY page_id ORDER BY place)::INTEGER - 1 AS card_no
    FROM page_parts a
    WHERE kind = 'article' AND EXISTS (
        FROM page_parts t WHERE t.page_id = a.page_id AND t.kind = 'title' AND t.place BETWEEN a.place AND a.stop
    )
), parts AS (
    SELECT p.* REPLACE (a.card_no AS card_no)
    FROM articles a JOIN page_parts p ON p.page_id = a.page_id AND p.place BETWEEN a.place AND a.stop
)
FROM {{card_fields}}
