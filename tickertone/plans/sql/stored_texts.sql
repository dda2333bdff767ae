SELECT ingest_seq AS id, concat_ws(' ', title, description, content_snippet) AS text FROM news_store
