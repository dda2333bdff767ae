-- uses: phrase_matches
SELECT ticker, phrase, count(article_id) AS article_count, count(*) FILTER (phrase_count = 1) AS sole_count,
       count(*) OVER (PARTITION BY phrase) AS ticker_count
FROM alias_phrases p
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY ticker, article_id) AS phrase_count FROM phrase_matches)
    USING (ticker, phrase)
WHERE p.watched
GROUP BY ticker, phrase
