SELECT ingest_seq, nullif(ticker, '') AS ticker, nullif(source_name, '') AS source_name,
       nullif(author, '') AS author, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(url, '') AS url, nullif(published_at, '') AS published_at,
       nullif(content_snippet, '') AS content_snippet, nullif(news_id, '') AS news_id,
       if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score,
       nullif(sentiment_label, '') AS sentiment_label
FROM news_store
