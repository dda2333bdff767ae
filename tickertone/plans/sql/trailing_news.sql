-- uses: anchored_store
SELECT ingest_seq, ticker, title, sentiment_score, published_time, anchor_time, window_days
FROM anchored_store
WHERE window_days IS NOT NULL
