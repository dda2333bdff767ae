-- The search results that enter the table earlier_store.
-- uses: news_for_tickers, attach_company_names
WITH batch AS (
    SELECT n.*, article_key, row_number() OVER (ORDER BY ticker_ord, interval_idx, newest_rank) AS turn
    FROM news_for_tickers n JOIN tagged_articles USING (ticker, article_id) JOIN attach_company_names USING (ticker)
), unseen AS (
    SELECT * FROM batch WHERE news_id NOT IN (SELECT news_id FROM earlier_store)
    QUALIFY turn = min(turn) OVER (PARTITION BY news_id)
)
SELECT * FROM unseen WHERE article_key NOT IN (SELECT article_key FROM earlier_store)
QUALIFY turn = min(turn) OVER (PARTITION BY article_key)
