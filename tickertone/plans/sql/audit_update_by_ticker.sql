-- uses: run_ticker_outcomes, update_news_store
WITH fates AS (
    SELECT f.run_id, f.ticker_ord, f.ticker,
           CASE WHEN a.news_id IS NOT NULL THEN 'added'
                WHEN s.news_id IS NOT NULL AND (s.run_id IS NULL OR s.run_id < f.run_id) THEN 'known'
                ELSE 'copy' END AS fate,
           CASE WHEN a.news_id IS NOT NULL THEN s.sentiment_score END AS score
    FROM fetched_batches f
    LEFT JOIN added_articles a USING (run_id, ticker_ord, interval_idx, pos)
    LEFT JOIN update_news_store s ON s.news_id = f.news_id
)
SELECT run_id, ticker_ord, ticker, outcome, retrieved_count,
       count(*) FILTER (fate = 'known') AS known_count, count(*) FILTER (fate = 'copy') AS copy_count,
       count(*) FILTER (fate = 'added') AS added_count, exact_mean(score) AS added_avg_sentiment
FROM run_ticker_outcomes LEFT JOIN fates USING (run_id, ticker_ord, ticker)
GROUP BY ALL
