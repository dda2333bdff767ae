-- uses: phrase_matches, filter_language_dates, score_sentiment
SELECT ticker AS symbol, count(*) AS article_count, count(DISTINCT source_name) AS source_count,
       exact_mean(sentiment_score) AS avg_sentiment, row_number() OVER (ORDER BY count(*) DESC, ticker) AS news_rank
FROM (SELECT DISTINCT ticker, article_id FROM phrase_matches WHERE NOT watched)
JOIN filter_language_dates USING (article_id)
JOIN score_sentiment USING (article_id)
GROUP BY ticker
