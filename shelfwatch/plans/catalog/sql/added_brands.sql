-- The rows that a load adds to brands, without their ids.
SELECT DISTINCT brand FROM {{typed_listings}} ANTI JOIN brands USING (brand)
