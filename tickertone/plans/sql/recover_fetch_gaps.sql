-- uses: search_queries, run_stops
WITH calendar AS (
    SELECT q.*, DATE '2025-03-01' + step::INT AS day
    FROM (SELECT DISTINCT ON (ticker) * FROM search_queries ORDER BY ticker_ord) q, range(31) steps(step)
    WHERE non_blank(ticker) IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM judged_pages p LEFT JOIN run_stops USING (run_id)
        WHERE p.page_no = 1 AND (cause IS NULL OR (cause = 'rate_limited' AND p.ticker_ord < stop_ord))
          AND upper(p.symbol) = c.ticker AND c.day BETWEEN p.from_date AND p.to_date AND p.fetched_at::DATE > c.day
    ) AS covered
    FROM calendar c
), missing AS (
    SELECT *, coalesce(max(day) FILTER (covered) OVER (PARTITION BY ticker ORDER BY day), DATE '2025-02-28') AS since
    FROM judged
    QUALIFY NOT covered
)
SELECT ticker, min(day) AS from_date, max(day) AS to_date, ticker_ord, search_query,
       row_number() OVER (ORDER BY min(day), ticker_ord) AS request_no, (request_no + 49) // 50 AS slot_no
FROM missing
GROUP BY ticker, ticker_ord, search_query, since, (day - since - 1) // 6
