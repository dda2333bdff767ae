-- uses: dated_store
SELECT ingest_seq, sentiment_score,
       CASE WHEN sentiment_score > 0.05 THEN 'green' WHEN sentiment_score < -0.05 THEN 'red' END AS highlight
FROM dated_store
