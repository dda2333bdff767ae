-- uses: keyed_store
SELECT * FROM keyed_store QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY news_id)
