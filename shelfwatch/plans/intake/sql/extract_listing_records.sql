WITH parts AS (
    FROM {{card_parts}}
    WHERE page_id IN (SELECT page_id FROM {{page_alignment_audit}} WHERE status != 'short')
)
FROM {{card_fields}}
