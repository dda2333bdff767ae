-- uses: phrase_matches
SELECT ticker, article_id, bool_or(in_title) AS in_title FROM phrase_matches WHERE watched GROUP BY ALL
