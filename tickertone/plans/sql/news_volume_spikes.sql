-- uses: upsert_daily_sentiment as daily
WITH baselines AS (
    SELECT d.ticker, d.news_day, d.article_count, d.avg_sentiment, count(*) AS days_with_news,
           sum(b.article_count) AS total, 30 * sum(b.article_count * b.article_count) - total * total AS spread
    FROM daily d JOIN daily b ON b.ticker = d.ticker AND b.news_day BETWEEN d.news_day - 30 AND d.news_day - 1
    GROUP BY d.ticker, d.news_day, d.article_count, d.avg_sentiment
)
SELECT ticker, news_day, article_count, total / 30 AS baseline_mean, sqrt(spread) / 30 AS baseline_stddev,
       avg_sentiment
FROM baselines
WHERE article_count >= 5 AND days_with_news >= 5 AND 30 * article_count > total
  AND (30 * article_count - total) * (30 * article_count - total) > 9 * spread
