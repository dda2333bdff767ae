SELECT ingest_seq, concat_ws(' ', non_blank(title), non_blank(description), non_blank(content_snippet)) AS text
FROM news_store
