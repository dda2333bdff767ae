-- uses: dated_store
WITH used AS (
    SELECT * FROM dated_store WHERE source_name IS NOT NULL AND ticker IS NOT NULL
), cells AS (
    SELECT source_name, ticker, count(*) AS article_count, exact_mean(sentiment_score) AS avg_sentiment,
           count(*) FILTER (sentiment_label = 'positive') AS positive_count,
           count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
           count(*) FILTER (sentiment_label = 'negative') AS negative_count
    FROM used
    GROUP BY ROLLUP (source_name, ticker)
)
SELECT *, article_count / CASE WHEN ticker IS NULL THEN (SELECT count(*) FROM used)
                               ELSE (SELECT count(*) FROM used u WHERE u.ticker = c.ticker) END AS coverage_share
FROM cells c
WHERE article_count > 0
