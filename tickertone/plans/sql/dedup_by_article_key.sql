-- uses: dedup_by_news_id
SELECT * FROM dedup_by_news_id QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY article_key)
