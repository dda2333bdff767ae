-- Every English article under each ticker that it mentions, with both keys.
-- uses: match_aliases, english_articles
SELECT ticker, a.*, content AS content_snippet,
       sha256(concat(upper(ticker), '|', strip(url), '|', strip(published_at))) AS news_id,
       sha256(concat(upper(strip(ticker)), '|', lower(strip(title)), '|', strip(published_at))) AS article_key
FROM match_aliases JOIN english_articles a USING (article_id)
