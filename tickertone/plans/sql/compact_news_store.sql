-- uses: keyed_store
SELECT ingest_seq, ticker, source_name, author, title, description, url, published_at, content_snippet, news_id,
       article_key, CASE WHEN NOT isnan(sentiment_score) THEN sentiment_score END AS sentiment_score,
       sentiment_label, stored_at
FROM keyed_store
