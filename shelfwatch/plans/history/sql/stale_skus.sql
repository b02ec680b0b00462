WITH runs AS (SELECT DISTINCT keyword, h.created FROM sku_history h JOIN skus ON skus.id = h.fk_sku_id)
SELECT id, sku_id, keyword, last_seen,
       (SELECT count(*) FROM runs WHERE runs.keyword = skus.keyword AND runs.created > last_seen) AS runs_since
FROM skus JOIN {{last_sightings}} USING (id)
WHERE is_stale
