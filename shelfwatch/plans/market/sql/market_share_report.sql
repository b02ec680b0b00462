SELECT * EXCLUDE (fk_brand_id) FROM {{stored_product_shares}}
