WITH records AS MATERIALIZED {{landed_records}}, listings AS MATERIALIZED {{valid_listings}}, codes AS (
    SELECT *, (SELECT count(*) FROM sku_history WHERE sku_id = l.sku_id)
                  + (SELECT count(*) FROM listings WHERE sku_id = l.sku_id) AS history_rows
    FROM {{latest_values}} l
)
SELECT batch_id, line_no, CASE WHEN NOT is_object THEN 'corrupt' WHEN c.reason IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       if(is_object, c.reason, 'corrupt') AS reason, if(c.reason IS NULL, NULL, json_text) AS json_text, codes.*
FROM {{checked_records}} c LEFT JOIN codes ON codes.sku_id = if(c.reason IS NULL, c.sku_id, NULL)
WHERE NOT is_blank
