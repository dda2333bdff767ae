-- uses: ticker_summary
SELECT ticker, article_count_total, avg_sentiment_total, article_count_1d, avg_sentiment_1d,
       article_count_7d, avg_sentiment_7d, article_count_30d, avg_sentiment_30d
FROM ticker_summary
