SELECT page_id,
       count(*) FILTER (kind = 'title')::INTEGER AS title_count,
       count(*) FILTER (kind = 'price')::INTEGER AS price_count,
       count(*) FILTER (kind = 'article')::INTEGER AS article_count,
       count(*) FILTER (kind = 'image')::INTEGER AS image_count,
       count(*) FILTER (kind = 'size')::INTEGER AS size_count,
       count(*) FILTER (kind = 'rating')::INTEGER AS rating_count,
       CASE WHEN count(html) = 0 THEN 'no_html'
            WHEN title_count = 0 THEN 'empty'
            WHEN least(price_count, article_count, image_count, size_count, rating_count) < title_count THEN 'short'
            WHEN greatest(price_count, article_count, image_count, size_count, rating_count) > title_count
                THEN 'surplus'
            ELSE 'aligned'
       END AS status
FROM result_pages LEFT JOIN {{card_parts}} USING (page_id)
GROUP BY page_id
