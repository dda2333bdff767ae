-- uses: dated_store
SELECT as_of, ticker, published_time, sentiment_score, sentiment_label
FROM (SELECT DISTINCT stored_at::DATE AS as_of FROM news_store) JOIN dated_store ON stored_at::DATE <= as_of
