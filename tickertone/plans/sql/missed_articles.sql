-- uses: tagged_articles
WITH findable AS (
    SELECT DISTINCT ticker, non_blank(url) AS link FROM tagged_articles
    WHERE link IS NOT NULL AND indexed_at <= (SELECT max(stored_at) FROM news_store)
)
SELECT ticker, count(*) AS findable_count, count(*) - count(is_stored) AS missed_count,
       count(is_stored) / count(*) AS recall
FROM findable
LEFT JOIN (SELECT DISTINCT ticker, strip(url) AS link, true AS is_stored FROM news_store) USING (ticker, link)
GROUP BY ticker
