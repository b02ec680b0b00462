-- One text record per page and card_no of the relation `parts`, from the first part of each kind.
WITH cards AS (
    SELECT page_id, card_no,
           arg_min(parts, place) FILTER (kind = 'article') AS article,
           arg_min(parts, place) FILTER (kind = 'title') AS title,
           arg_min(parts, place) FILTER (kind = 'price') AS amount,
           arg_min(parts, place) FILTER (kind = 'image') AS image,
           arg_min(parts, place) FILTER (kind = 'size') AS infos,
           arg_min(parts, place) FILTER (kind = 'rating') AS rating
    FROM parts
    GROUP BY ALL
)
SELECT page_id, card_no, keyword, coalesce(label, 'Not Found') AS brand,
       article.id AS sku_id, title.heading AS product, amount.paragraph AS price,
       regexp_extract_all(rating.reviews, '\(([0-9]+)\)', 1)[1] AS ratings,
       replace(regexp_extract_all(rating.stars, '.*de\s*(.*)', 1)[1], ' sur ', '/') AS stars,
       strftime(run_time, '%Y-%m-%d %H:%M:%S') AS create_time,
       'https://www.shop.example' || title.href AS url, image.src AS img_url, infos.size AS base_size,
       'scrapping' AS data_source
FROM cards
JOIN result_pages USING (page_id)
LEFT JOIN (FROM {{brand_facet_labels}} WHERE is_selected) USING (page_id)
WHERE title IS NOT NULL
