-- uses: dedup_by_article_key as earlier_store, added_articles
SELECT ticker, source_name, author, title, description, url, published_at, content_snippet, news_id, article_key,
       run_id
FROM (SELECT * FROM earlier_store UNION ALL BY NAME SELECT * FROM added_articles)
