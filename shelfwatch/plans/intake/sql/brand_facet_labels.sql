WITH elements AS MATERIALIZED {{page_elements}}, panels AS (
    SELECT page_id, min(place) AS place, arg_min(stop, place) AS stop
    FROM elements
    WHERE tag = 'div' AND contains(start_tag, ' aria-label="Marque"')
    GROUP BY page_id
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY e.place)::INTEGER - 1 AS label_index,
       e.text AS label, label_index = brand_index AS is_selected
FROM elements e JOIN panels USING (page_id) JOIN result_pages USING (page_id)
WHERE e.tag = 'span' AND e.classes @> ['filters-checkbox__option__label']
  AND e.place BETWEEN panels.place AND panels.stop
