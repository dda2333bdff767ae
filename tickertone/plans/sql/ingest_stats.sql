-- uses: merge_store
SELECT run_id, CASE WHEN cause IS NULL THEN 'complete' WHEN cause = 'error' THEN 'failed' ELSE cause END AS outcome,
       (SELECT count(*) FROM merge_store s WHERE s.run_id IS NULL OR s.run_id < r.run_id) AS existing_count,
       (SELECT count(*) FROM fetched_batches f WHERE f.run_id = r.run_id) AS fetched_count,
       (SELECT count(*) FROM fetched_batches f LEFT JOIN merge_store s ON s.news_id = f.news_id
        WHERE f.run_id = r.run_id AND (s.news_id IS NULL OR s.run_id >= f.run_id)) AS new_count,
       (SELECT count(*) FROM merge_store s WHERE s.run_id IS NULL OR s.run_id <= r.run_id) AS final_count
FROM (SELECT DISTINCT run_id FROM response_pages) r LEFT JOIN run_stops USING (run_id)
