-- uses: ticker_summary
SELECT * FROM ticker_summary
