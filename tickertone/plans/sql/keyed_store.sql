-- uses: with_news_id, with_article_key
SELECT s.* REPLACE (
           CASE WHEN bool_or(s.news_id IS NULL) OVER () THEN n.news_id ELSE s.news_id END AS news_id),
       article_key
FROM news_store s JOIN with_news_id n USING (ingest_seq) JOIN with_article_key USING (ingest_seq)
