SELECT news_id AS id, concat_ws(' ', title, description, content_snippet) AS text
FROM (SELECT * FROM earlier_store UNION ALL BY NAME SELECT * FROM added_articles)
