-- uses: dated_store
SELECT ingest_seq, label_of(sentiment_score) AS sentiment_label FROM dated_store
