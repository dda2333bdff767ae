SELECT article_id AS id, concat_ws(' ', title, description, content) AS text FROM article_corpus
