WITH seen AS (
    SELECT DISTINCT keyword, skus.id, date_trunc('month', h.created) AS month
    FROM sku_history h JOIN skus ON skus.id = h.fk_sku_id
), now AS (
    SELECT *, month = min(month) OVER (PARTITION BY id) AS is_first FROM seen
), before AS (
    SELECT keyword, id, month + INTERVAL 1 MONTH AS month, true AS was_seen FROM seen
)
SELECT keyword, strftime(month, '%Y_%m') AS year_month,
       count(is_first) AS seen,
       count(*) FILTER (is_first) AS first_time,
       count(is_first) FILTER (was_seen) AS continued,
       count(*) FILTER (NOT is_first AND was_seen IS NULL) AS returned,
       count(*) FILTER (is_first IS NULL) AS dropped
FROM now FULL JOIN before USING (keyword, id, month)
WHERE month <= (SELECT max(created) FROM sku_history)
GROUP BY ALL
