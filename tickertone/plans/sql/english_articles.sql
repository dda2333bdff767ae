SELECT *, utc_time(published_at) AS published_time FROM article_corpus WHERE lang = 'en'
