-- uses: ticker_summary
SELECT ticker, article_count_7d, avg_sentiment_7d FROM ticker_summary WHERE article_count_7d IS NOT NULL
