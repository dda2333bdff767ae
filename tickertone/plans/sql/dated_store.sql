-- The store with parsed times, and with NaN scores as null.
SELECT * REPLACE (if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score),
       utc_time(published_at) AS published_time
FROM news_store
