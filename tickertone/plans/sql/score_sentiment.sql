-- uses: corpus_texts as texts, text_scores
SELECT id AS article_id, sentiment_score, sentiment_label FROM text_scores
