-- uses: score_sentiment, human_tones
WITH cells AS (
    SELECT human_tone, unnest(['positive', 'neutral', 'negative', 'unscored']) AS scored_label
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS human_tone)
), judged AS (
    SELECT article_id, human_tone, coalesce(sentiment_label, 'unscored') AS scored_label
    FROM human_tones JOIN score_sentiment USING (article_id)
)
SELECT human_tone, scored_label, count(article_id) AS article_count,
       article_count / nullif(sum(article_count) OVER (PARTITION BY human_tone), 0) AS tone_share
FROM cells LEFT JOIN judged USING (human_tone, scored_label)
GROUP BY human_tone, scored_label
