-- uses: tagged_articles, score_sentiment
WITH by_url AS (
    SELECT * FROM tagged_articles QUALIFY row_number() OVER (PARTITION BY ticker, url ORDER BY article_id) = 1
), by_id AS (
    SELECT * FROM by_url QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY article_id, ticker) = 1
)
SELECT ticker, article_id, news_id, article_key, date_trunc('month', published_time)::DATE AS published_month,
       sentiment_score, sentiment_label
FROM by_id JOIN score_sentiment USING (article_id)
QUALIFY row_number() OVER (PARTITION BY article_key ORDER BY article_id, ticker) = 1
