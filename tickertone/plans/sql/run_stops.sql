-- Where and why each run stopped, if only first pages count.
-- uses: judged_pages
SELECT run_id, ticker_ord AS stop_ord, outcome AS cause
FROM judged_pages
WHERE page_no = 1 AND outcome <> 'ok'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ticker_ord, interval_idx) = 1
