-- The six kinds of element that make up product cards, numbered per page and kind, with the fields in each.
WITH elements AS MATERIALIZED {{page_elements}}, parts AS (
    SELECT *,
           CASE WHEN tag = 'article' AND regexp_matches(path, '<li [^>]*[" ]product-grid-item[" ]') THEN 'article'
                WHEN tag = 'img' AND regexp_matches(path, '<div [^>]*[" ]product-card-image[" ]') THEN 'image'
                WHEN tag != 'div' THEN NULL
                WHEN classes @> ['ds-product-card__title', 'ds-product-card__shimzone--large'] THEN 'title'
                WHEN classes @> ['product-price__amount', 'product-price__amount--main'] THEN 'price'
                WHEN classes @> ['main-layout__infos'] THEN 'size'
                WHEN classes @> ['main-layout__infos-product'] THEN 'rating'
           END AS kind
    FROM elements
    WHERE kind IS NOT NULL
)
SELECT p.page_id, p.kind, p.place, p.stop,
       row_number() OVER (PARTITION BY p.page_id, p.kind ORDER BY p.place)::INTEGER - 1 AS card_no,
       regexp_extract_all(p.start_tag, ' id="([^"]*)"', 1)[1] AS id,
       regexp_extract_all(p.start_tag, ' src="([^"]*)"', 1)[1] AS src,
       arg_min(e.trimmed, e.place) FILTER (e.tag = 'h3') AS heading,
       arg_min(e.trimmed, e.place) FILTER (e.tag = 'p') AS paragraph,
       regexp_extract_all(arg_min(e.start_tag, e.place) FILTER (e.tag = 'a'), ' href="([^"]*)"', 1)[1] AS href,
       arg_min(e.text, e.place) FILTER (e.tag = 'p' AND e.path LIKE '%refonte__shimzone--small%') AS size,
       arg_min(e.trimmed, e.place) FILTER (e.tag = 'p' AND e.path LIKE '%main-layout__rating%<div%') AS reviews,
       arg_min(e.trimmed, e.place) FILTER (e.tag = 'span' AND e.path LIKE '%main-layout__rating%<a %') AS stars
FROM parts p
LEFT JOIN elements e ON e.page_id = p.page_id AND e.place > p.place AND e.place < p.stop
GROUP BY p.page_id, p.kind, p.place, p.stop, p.start_tag
