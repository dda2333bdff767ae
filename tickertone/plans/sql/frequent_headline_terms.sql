WITH titles AS (
    SELECT sentiment_label, list_distinct(words(title)) AS terms,
           count(*) OVER (PARTITION BY sentiment_label) AS title_count
    FROM news_store
    WHERE title IS NOT NULL AND sentiment_label IN ('positive', 'neutral', 'negative')
)
SELECT sentiment_label, term, count(*) AS estimated_count, title_count
FROM (SELECT sentiment_label, title_count, unnest(terms) AS term FROM titles)
GROUP BY ALL
HAVING 100 * estimated_count >= title_count
