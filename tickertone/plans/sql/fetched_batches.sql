-- uses: returned_articles, run_stops
SELECT a.* EXCLUDE (page_no, fetched_at)
FROM returned_articles a LEFT JOIN run_stops USING (run_id)
WHERE page_no = 1 AND (cause IS NULL OR (cause = 'rate_limited' AND ticker_ord < stop_ord))
QUALIFY row_number() OVER (PARTITION BY run_id, ticker_ord, url ORDER BY interval_idx, pos) = 1
