SELECT ingest_seq, sha256(concat(upper(ticker), '|', strip(url), '|', strip(published_at))) AS news_id
FROM news_store
