-- Every article and alias phrase that occurs in one of its fields.
-- uses: alias_phrases
WITH fields AS (
    SELECT article_id, unnest([true, false, false]) AS is_title, unnest([title, description, content]) AS text
    FROM article_corpus
), candidates AS (
    SELECT article_id, is_title, ' ' || array_to_string(words(text), ' ') || ' ' AS padded,
           list_distinct(words(text)) AS vocabulary
    FROM fields
)
SELECT ticker, watched, phrase, article_id, bool_or(is_title) AS in_title
FROM (SELECT article_id, is_title, padded, unnest(vocabulary) AS word FROM candidates)
JOIN alias_phrases ON word = split_part(phrase, ' ', 1)
WHERE contains(padded, ' ' || phrase || ' ')
GROUP BY ALL
