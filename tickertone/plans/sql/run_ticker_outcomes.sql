-- uses: fetched_batches
SELECT run_id, ticker_ord, ticker,
       CASE WHEN cause IS NULL THEN 'fetched' WHEN cause = 'error' THEN 'failed'
            WHEN ticker_ord < stop_ord THEN 'fetched' WHEN ticker_ord = stop_ord THEN 'rate_limited'
            ELSE 'skipped' END AS outcome,
       count(pos) AS retrieved_count
FROM (SELECT DISTINCT run_id, ticker_ord, upper(symbol) AS ticker FROM response_pages)
LEFT JOIN run_stops USING (run_id)
LEFT JOIN fetched_batches USING (run_id, ticker_ord, ticker)
GROUP BY ALL
