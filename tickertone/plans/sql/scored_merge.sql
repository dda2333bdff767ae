-- The tables earlier_store and added_articles together, with missing scores filled.
-- uses: merged_texts as texts, text_scores
SELECT ticker, source_name, author, title, description, url, published_at, content_snippet, news_id, article_key,
       CASE WHEN NOT isnan(m.sentiment_score) THEN m.sentiment_score ELSE t.sentiment_score END AS sentiment_score,
       CASE WHEN NOT isnan(m.sentiment_score) THEN m.sentiment_label ELSE t.sentiment_label END AS sentiment_label
FROM (SELECT * FROM earlier_store UNION ALL BY NAME SELECT * FROM added_articles) m
JOIN text_scores t ON id = news_id
