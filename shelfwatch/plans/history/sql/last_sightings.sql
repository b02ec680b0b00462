-- When each product row's code was last seen, and whether that is over 30 days before the end of the history.
SELECT id, coalesce(newest, created) AS last_seen,
       coalesce(last_seen < (SELECT max(created) - INTERVAL 30 DAYS FROM sku_history), false) AS is_stale
FROM skus LEFT JOIN (SELECT sku_id, max(created) AS newest FROM sku_history GROUP BY sku_id) USING (sku_id)
