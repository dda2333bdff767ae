-- uses: dated_store
SELECT ingest_seq, ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY published_time DESC NULLS LAST, ingest_seq)
           AS extract_position,
       published_time,
       max(stored_at) OVER (PARTITION BY ticker) = (SELECT max(stored_at) FROM news_store) AS refreshed
FROM dated_store
WHERE ticker IS NOT NULL
