-- uses: dated_store
SELECT ingest_seq, problem, ticker
FROM (
    SELECT ingest_seq, ticker, unnest([
        CASE WHEN non_blank(ticker) IS NULL THEN 'no_ticker' END,
        CASE WHEN ticker <> upper(non_blank(ticker)) THEN 'ticker_form' END,
        CASE WHEN non_blank(url) IS NULL THEN 'no_url' END,
        CASE WHEN concat(strip(title), strip(description), strip(content_snippet)) = '' THEN 'no_text' END,
        CASE WHEN published_time IS NULL THEN 'undated' END,
        CASE WHEN published_time > stored_at THEN 'future_time' END,
        CASE WHEN sentiment_score NOT BETWEEN -1 AND 1 THEN 'score_range' END,
        CASE WHEN sentiment_label IS DISTINCT FROM label_of(sentiment_score) THEN 'label_mismatch' END
    ]) AS problem
    FROM dated_store
)
WHERE problem IS NOT NULL
