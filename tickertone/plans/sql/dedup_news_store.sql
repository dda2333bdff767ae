-- uses: dedup_by_article_key
SELECT s.ingest_seq,
       CASE WHEN i.ingest_seq <> s.ingest_seq THEN 'same_news_id'
            WHEN k.ingest_seq <> s.ingest_seq THEN 'same_article_key' ELSE 'kept' END AS verdict,
       coalesce(nullif(i.ingest_seq, s.ingest_seq), nullif(k.ingest_seq, s.ingest_seq)) AS duplicate_of
FROM keyed_store s
JOIN dedup_by_news_id i ON i.news_id = s.news_id
LEFT JOIN dedup_by_article_key k ON k.article_key = s.article_key
