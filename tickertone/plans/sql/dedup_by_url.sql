-- uses: returned_articles
SELECT * EXCLUDE (news_id, article_key)
FROM returned_articles
QUALIFY row_number() OVER (PARTITION BY run_id, ticker_ord, url ORDER BY interval_idx, page_no, pos) = 1
