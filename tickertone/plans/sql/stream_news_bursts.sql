-- uses: ticker_days
WITH marked AS (
    SELECT ticker, published_time, sentiment_score,
           published_time > lag(published_time) OVER (PARTITION BY ticker ORDER BY published_time)
               + INTERVAL 60 MINUTE AS opens
    FROM ticker_days
)
SELECT ticker, min(published_time) AS first_time, max(published_time) AS last_time, count(*) AS article_count,
       exact_mean(sentiment_score) AS avg_sentiment
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY published_time) AS burst FROM marked)
GROUP BY ticker, burst
HAVING article_count >= 3
