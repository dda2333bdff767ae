SELECT article_id, tone AS human_tone
FROM article_reviews
WHERE tone IN ('positive', 'neutral', 'negative')
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY reviewed_at DESC, review_id DESC) = 1
