WITH records AS MATERIALIZED {{extract_listing_records}}
SELECT p.keyword, run_time, count(DISTINCT page_id) AS page_count,
       count(*) FILTER (card_no IS NULL) AS barren_pages, count(card_no) AS record_count,
       count(card_no) FILTER (reason IS NULL) AS valid_records,
       coalesce(sum(typed_price) FILTER (reason IS NULL), 0)::BIGINT AS price_sum
FROM result_pages p LEFT JOIN {{checked_records}} USING (page_id)
GROUP BY ALL
