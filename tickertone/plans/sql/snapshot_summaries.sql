-- The ticker summary of each as_of in the table snapshots.
WITH windowed AS (
    SELECT *, max(published_time) OVER (PARTITION BY as_of) AS anchor,
           published_time >= anchor - INTERVAL 24 HOUR AS in_1d, CASE WHEN in_1d THEN sentiment_score END AS s1,
           published_time >= anchor - INTERVAL 168 HOUR AS in_7d, CASE WHEN in_7d THEN sentiment_score END AS s7,
           published_time >= anchor - INTERVAL 720 HOUR AS in_30d, CASE WHEN in_30d THEN sentiment_score END AS s30
    FROM snapshots
)
SELECT as_of, ticker,
       nullif(count(*) FILTER (in_1d), 0) AS article_count_1d,
       nullif(count(*) FILTER (in_7d), 0) AS article_count_7d,
       nullif(count(*) FILTER (in_30d), 0) AS article_count_30d,
       count(*) AS article_count_total,
       exact_mean(s1) AS avg_sentiment_1d, exact_mean(s7) AS avg_sentiment_7d, exact_mean(s30) AS avg_sentiment_30d,
       exact_mean(sentiment_score) AS avg_sentiment_total,
       count(*) FILTER (sentiment_label = 'positive') AS positive_total,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_total,
       count(*) FILTER (sentiment_label = 'negative') AS negative_total
FROM windowed
WHERE ticker IS NOT NULL
GROUP BY as_of, ticker
