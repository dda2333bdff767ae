-- uses: anchored_store
WITH totals AS (
    SELECT ticker, count(*) AS row_count, max(published_time) AS newest, min(window_days) AS window_days
    FROM anchored_store WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT ticker, coalesce(non_blank(long_name), non_blank(short_name)) IS NOT NULL AS has_name,
       coalesce(row_count, 0) AS article_count, newest,
       CASE WHEN watched IS NULL THEN 'unwatched' WHEN row_count IS NULL THEN 'no_news'
            WHEN window_days <= 7 THEN 'active' ELSE 'silent' END AS coverage
FROM (SELECT DISTINCT upper(symbol) AS ticker, true AS watched FROM watchlist)
FULL JOIN totals USING (ticker)
LEFT JOIN companies ON symbol = ticker
