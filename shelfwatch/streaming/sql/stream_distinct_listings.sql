SELECT DISTINCT * FROM {{typed_listings}}
