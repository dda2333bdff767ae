-- uses: ticker_days
WITH covered AS (
    SELECT d.ticker, d.news_day, d.news_day - r.news_day AS age, sentiment_score AS s30,
           CASE WHEN age < 7 THEN s30 END AS s7, CASE WHEN age < 1 THEN s30 END AS s1
    FROM (SELECT DISTINCT ticker, news_day FROM ticker_days) d
    JOIN ticker_days r ON r.ticker = d.ticker AND r.news_day BETWEEN d.news_day - 29 AND d.news_day
)
SELECT ticker, news_day, count(*) FILTER (age < 1) AS article_count_1d,
       count(*) FILTER (age < 7) AS article_count_7d, count(*) AS article_count_30d,
       exact_mean(s1) AS avg_sentiment_1d, exact_mean(s7) AS avg_sentiment_7d, exact_mean(s30) AS avg_sentiment_30d
FROM covered
GROUP BY ticker, news_day
