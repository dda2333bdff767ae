SELECT [article_id, 0] AS id, title AS text FROM article_corpus WHERE lang = 'en'
UNION ALL
SELECT [article_id, 1], concat_ws(' ', description, content) FROM article_corpus WHERE lang = 'en'
