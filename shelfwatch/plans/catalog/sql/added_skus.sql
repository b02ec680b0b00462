-- The rows that a load adds to skus, with the brand's name in place of the ids.
FROM {{earliest_listings}} ANTI JOIN skus USING (sku_id)
