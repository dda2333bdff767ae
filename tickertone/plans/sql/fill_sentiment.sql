-- uses: dated_store, stored_texts as texts, text_scores
SELECT ingest_seq, ticker, coalesce(s.sentiment_score, t.sentiment_score) AS sentiment_score,
       CASE WHEN s.sentiment_score IS NULL THEN t.sentiment_label ELSE s.sentiment_label END AS sentiment_label,
       s.sentiment_score IS NULL AS was_missing
FROM dated_store s JOIN text_scores t ON id = ingest_seq
