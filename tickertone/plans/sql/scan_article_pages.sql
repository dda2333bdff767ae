-- uses: returned_articles
SELECT * EXCLUDE (fetched_at, news_id, article_key) FROM returned_articles
