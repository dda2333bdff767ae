-- uses: ticker_days
SELECT ticker, time_bucket(INTERVAL 6 HOUR, published_time) - to_hours(earlier) AS window_start,
       count(sentiment_score) AS scored_count, count(*) FILTER (sentiment_score <= -0.05) AS negative_count
FROM (SELECT ticker, published_time, sentiment_score, unnest([0, 6, 12, 18]) AS earlier FROM ticker_days)
GROUP BY ALL
HAVING negative_count >= 3 AND 2 * negative_count > scored_count
