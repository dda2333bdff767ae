-- uses: dated_store
SELECT ingest_seq, published_at, published_time FROM dated_store
