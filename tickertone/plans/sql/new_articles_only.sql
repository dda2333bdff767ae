-- uses: fetched_batches, keyed_store
SELECT run_id, ticker_ord, interval_idx, pos, ticker, title, url, published_at, news_id
FROM fetched_batches
WHERE news_id NOT IN (SELECT news_id FROM keyed_store)
