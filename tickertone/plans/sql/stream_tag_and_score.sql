-- uses: tagged_articles, score_sentiment
SELECT ticker, article_id, news_id, published_time, sentiment_score, sentiment_label
FROM tagged_articles JOIN score_sentiment USING (article_id)
