-- uses: judged_pages
WITH due AS (
    SELECT * FROM judged_pages p
    WHERE page_no BETWEEN 1 AND 5 AND page_no - 1 = (
        SELECT count(*) FROM judged_pages e
        WHERE e.run_id = p.run_id AND e.ticker_ord = p.ticker_ord AND e.interval_idx = p.interval_idx
          AND e.page_no BETWEEN 1 AND p.page_no - 1 AND e.article_count >= 100)
), stops AS (
    SELECT * FROM due WHERE outcome <> 'ok'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ticker_ord, interval_idx, page_no) = 1
)
SELECT run_id, d.ticker_ord, d.interval_idx, d.page_no, upper(d.symbol) AS ticker, d.article_count
FROM due d LEFT JOIN stops s USING (run_id)
WHERE s.outcome IS NULL OR (s.outcome = 'rate_limited' AND d.ticker_ord < s.ticker_ord)
