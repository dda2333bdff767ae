-- uses: judged_pages
SELECT run_id, ticker_ord, interval_idx, page_no, symbol, http_status FROM judged_pages WHERE reply IS NULL
