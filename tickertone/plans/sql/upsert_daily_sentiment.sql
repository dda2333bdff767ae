-- uses: ticker_days
SELECT ticker, news_day, count(*) AS article_count, count(sentiment_score) AS scored_count,
       exact_mean(sentiment_score) AS avg_sentiment,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       max(stored_at) AS last_stored_at
FROM ticker_days
GROUP BY ticker, news_day
