-- uses: update_news_store
SELECT * FROM update_news_store
