SELECT utc_time(published_at) AS published_time, ticker, source_name, author, title, description,
       sentiment_score, sentiment_label, url, ingest_seq, published_at, content_snippet, news_id, stored_at
FROM news_store
ORDER BY ticker NULLS LAST, published_time DESC NULLS LAST, ingest_seq
