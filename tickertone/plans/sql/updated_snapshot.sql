-- uses: update_news_store
SELECT 0 AS as_of, *, utc_time(published_at) AS published_time FROM update_news_store
