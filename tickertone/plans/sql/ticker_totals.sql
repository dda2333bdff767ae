-- uses: ticker_summary
SELECT ticker, article_count_total, avg_sentiment_total FROM ticker_summary
