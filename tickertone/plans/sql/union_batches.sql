-- uses: fetched_batches
SELECT * FROM news_store UNION ALL BY NAME SELECT * FROM fetched_batches
