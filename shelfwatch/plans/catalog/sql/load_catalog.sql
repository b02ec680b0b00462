WITH listings AS MATERIALIZED {{typed_listings}}
FROM {{load_summary}}
