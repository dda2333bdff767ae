-- uses: run_ticker_outcomes, attach_company_names
WITH successes AS (
    SELECT ticker, max(run_id) AS last_fetched_run, max(to_date) AS fetched_through
    FROM run_ticker_outcomes JOIN response_pages USING (run_id, ticker_ord)
    WHERE outcome = 'fetched' AND upper(symbol) = ticker
    GROUP BY ticker
), tickers AS (
    SELECT ticker, ticker_ord, last_fetched_run, fetched_through,
           (SELECT count(DISTINCT run_id) FROM run_ticker_outcomes o
            WHERE o.ticker = w.ticker AND (last_fetched_run IS NULL OR run_id > last_fetched_run)) AS missed_runs
    FROM attach_company_names w LEFT JOIN successes USING (ticker)
)
SELECT *, row_number() OVER (ORDER BY fetched_through NULLS FIRST, missed_runs DESC, ticker_ord) AS priority
FROM tickers
