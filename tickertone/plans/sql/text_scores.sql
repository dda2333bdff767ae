-- The score and label of each row of texts(id, text).
-- uses: token_contributions
WITH sums AS (
    SELECT id, sum(contribution)::DOUBLE AS total FROM token_contributions GROUP BY id
), scores AS (
    SELECT id, len(regexp_extract_all(text, '\?')) AS questions,
           0.292 * least(len(regexp_extract_all(text, '!')), 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS gain,
           coalesce(total + sign(total) * gain, 0) AS x,
           CASE WHEN non_blank(text) IS NOT NULL THEN round(x / sqrt(x * x + 15), 4) + 0 END AS sentiment_score
    FROM texts LEFT JOIN sums USING (id)
)
SELECT id, sentiment_score, label_of(sentiment_score) AS sentiment_label FROM scores
