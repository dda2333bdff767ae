-- What each lexicon token adds to the score of its row of texts(id, text).
WITH split AS (
    SELECT id, regexp_matches(text, '\p{Ll}') AS has_lower_case,
           regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS pieces
    FROM texts
), pieces AS (
    SELECT id, has_lower_case, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split
), tokens AS (
    SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare,
           lower(CASE WHEN length(bare) < 3 THEN piece ELSE bare END) AS token
    FROM pieces
), marked AS (
    SELECT t.*, CASE effect WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END AS degree,
           CASE effect WHEN 'negator' THEN -0.74 ELSE 1.00 END AS factor
    FROM tokens t LEFT JOIN modifier_words USING (token)
), in_context AS (
    SELECT id, token,
           CASE WHEN has_lower_case AND regexp_matches(piece, '\p{Lu}') AND NOT regexp_matches(piece, '\p{Ll}')
                THEN 0.733 ELSE 0 END
               + lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w + 0.9 * lag(degree, 3, 0) OVER w AS gain,
           lag(factor, 1, 1) OVER w * lag(factor, 2, 1) OVER w * lag(factor, 3, 1) OVER w AS negation,
           CASE sign(place - min(place) FILTER (token = 'but') OVER (PARTITION BY id))
               WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1.0 END AS contrast
    FROM marked
    WINDOW w AS (PARTITION BY id ORDER BY place)
)
SELECT id, token,
       (valence::DECIMAL(20, 9) + sign(valence)::TINYINT * gain) * negation * contrast AS contribution
FROM in_context JOIN sentiment_lexicon USING (token)
