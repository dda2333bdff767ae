-- The dated rows that have a ticker.
-- uses: anchored_store
SELECT * FROM anchored_store WHERE ticker IS NOT NULL AND published_time IS NOT NULL
