SELECT keyword, row_number() OVER w::INTEGER AS place, sku_id, product, price, ratings, revenue_index, proportion,
       sum(proportion) OVER w AS cumulative_proportion
FROM {{market_share_report}}
WINDOW w AS (PARTITION BY keyword ORDER BY revenue_index DESC, sku_id, price)
QUALIFY place <= 10
