WITH records AS MATERIALIZED {{extract_listing_records}}, listings AS MATERIALIZED {{valid_listings}}
FROM {{load_summary}}
