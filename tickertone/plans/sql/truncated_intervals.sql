-- uses: judged_pages
SELECT run_id, ticker_ord, interval_idx, upper(symbol) AS ticker, from_date, to_date,
       CASE WHEN json_type(reply, '$.totalResults') LIKE '%BIGINT'
            THEN try_cast(reply ->> 'totalResults' AS BIGINT) END AS total_results,
       landed_count, total_results - landed_count AS missing_count
FROM (
    SELECT *, sum(article_count) OVER (PARTITION BY run_id, ticker_ord, interval_idx)::BIGINT AS landed_count
    FROM judged_pages WHERE outcome = 'ok'
)
WHERE page_no = 1 AND missing_count > 0
