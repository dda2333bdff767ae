-- uses: dedup_by_article_key, fill_sentiment
SELECT ingest_seq, s.ticker, source_name, author, title, description, url, published_at, content_snippet,
       news_id, article_key, f.sentiment_score, f.sentiment_label
FROM dedup_by_article_key s JOIN fill_sentiment f USING (ingest_seq)
