-- uses: search_queries, search_intervals
SELECT ticker_ord, interval_idx, ticker, search_query, from_date, to_date
FROM (SELECT *, unnest(range(6))::INT AS interval_idx FROM search_queries)
JOIN search_intervals USING (interval_idx)
