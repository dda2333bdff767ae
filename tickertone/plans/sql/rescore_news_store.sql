-- uses: dated_store, stored_texts as texts, text_scores
SELECT ingest_seq, ticker, s.sentiment_score AS old_score, t.sentiment_score AS new_score,
       s.sentiment_label AS old_label, t.sentiment_label AS new_label
FROM dated_store s JOIN text_scores t ON id = ingest_seq
WHERE s.sentiment_label IS DISTINCT FROM t.sentiment_label
