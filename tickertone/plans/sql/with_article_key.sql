SELECT ingest_seq,
       sha256(concat(upper(strip(ticker)), '|', lower(strip(title)), '|', strip(published_at))) AS article_key
FROM news_store
