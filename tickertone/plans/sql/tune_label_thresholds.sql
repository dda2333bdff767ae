-- uses: score_sentiment, human_tones
WITH grid AS (
    SELECT positive_cut, unnest(range(5, 100, 5))::INT AS negative_cut
    FROM (SELECT unnest(range(5, 100, 5))::INT AS positive_cut)
), judged AS (
    SELECT human_tone, round(sentiment_score * 10000) AS units, indexed_at < TIMESTAMP '2025-03-15' AS is_train
    FROM article_corpus JOIN human_tones USING (article_id) JOIN score_sentiment USING (article_id)
    WHERE lang = 'en' AND sentiment_score IS NOT NULL
), counts AS (
    SELECT positive_cut, negative_cut, count(*) FILTER (is_train) AS train_correct,
           count(*) FILTER (NOT is_train) AS held_out_correct
    FROM grid LEFT JOIN judged ON human_tone = CASE
        WHEN units >= positive_cut * 100 THEN 'positive' WHEN units <= -negative_cut * 100 THEN 'negative'
        ELSE 'neutral' END
    GROUP BY positive_cut, negative_cut
)
SELECT *, row_number() OVER (ORDER BY train_correct DESC, positive_cut, negative_cut) = 1 AS chosen FROM counts
