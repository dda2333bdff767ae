-- uses: newest_per_interval, tagged_articles
SELECT ticker, source_name, author, title, description, url, published_at, content_snippet, news_id, article_id,
       interval_idx, newest_rank
FROM newest_per_interval JOIN tagged_articles USING (ticker, article_id)
QUALIFY row_number() OVER (PARTITION BY ticker, url ORDER BY interval_idx, newest_rank) = 1
