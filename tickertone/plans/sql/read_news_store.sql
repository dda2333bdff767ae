SELECT * FROM news_store
