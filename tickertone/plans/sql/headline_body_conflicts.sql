-- uses: titles_and_bodies as texts, text_scores
SELECT article_id, source_name, t.sentiment_score AS title_score, b.sentiment_score AS body_score
FROM article_corpus
JOIN text_scores t ON t.id = [article_id, 0]
JOIN text_scores b ON b.id = [article_id, 1]
WHERE (title_score >= 0.05 AND body_score <= -0.05) OR (title_score <= -0.05 AND body_score >= 0.05)
