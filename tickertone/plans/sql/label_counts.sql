-- uses: ticker_summary
SELECT ticker, positive_total, neutral_total, negative_total FROM ticker_summary
