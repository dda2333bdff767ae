-- uses: keyed_store
SELECT ingest_seq, k.news_id, article_key, k.news_id IS DISTINCT FROM s.news_id AS replaced
FROM keyed_store k JOIN news_store s USING (ingest_seq)
