-- uses: anchored_store
SELECT s.*, published_time, anchor_time
FROM news_store s JOIN anchored_store USING (ingest_seq)
WHERE window_days <= 7
