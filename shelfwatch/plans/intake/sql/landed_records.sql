-- Every landed line with the twelve text columns that it gives, which are null unless it is a JSON object.
SELECT batch_id, line_no, json_text,
       regexp_full_match(json_text, '[\x00-\x20]*') AS is_blank, object IS NOT NULL AS is_object,
       object ->> 'KeyWord' AS keyword, object ->> 'Brand' AS brand, object ->> 'SKU_ID' AS sku_id,
       object ->> 'Product' AS product, object ->> 'Price' AS price, object ->> 'Ratings' AS ratings,
       object ->> 'Stars' AS stars, object ->> 'Create' AS create_time, object ->> 'url' AS url,
       object ->> 'img_url' AS img_url, object ->> 'BaseSize' AS base_size, object ->> 'source' AS data_source
FROM (
    SELECT *, CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{') THEN json_text END AS object
    FROM landing_lines
)
