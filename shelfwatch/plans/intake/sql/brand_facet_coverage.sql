WITH finished AS (
    SELECT DISTINCT page_id, true AS is_finished
    FROM {{page_elements}}
    WHERE tag = 'div' AND contains(start_tag, ' style="width: 100%;"')
      AND regexp_matches(path, '<div [^>]*[" ]pagination__bar-bg[" ]')
)
SELECT keyword, run_time, count(DISTINCT page_id) AS page_count,
       count(DISTINCT label) AS brands_offered,
       count(DISTINCT label) FILTER (is_selected) AS brands_captured,
       brands_captured / nullif(brands_offered, 0) AS coverage,
       count(DISTINCT page_id) FILTER (is_finished IS NULL) AS unfinished_pages
FROM result_pages LEFT JOIN {{brand_facet_labels}} USING (page_id) LEFT JOIN finished USING (page_id)
GROUP BY keyword, run_time
