-- uses: refresh_ticker_extracts
SELECT * EXCLUDE (refreshed) FROM refresh_ticker_extracts
