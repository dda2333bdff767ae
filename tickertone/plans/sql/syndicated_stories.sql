-- uses: keyed_store
SELECT g.article_key, ticker, title, first_seq, source_name AS first_source, row_count, url_count, source_count
FROM (
    SELECT article_key, min(ingest_seq) AS first_seq, count(*) AS row_count,
           count(DISTINCT non_blank(url)) AS url_count, count(DISTINCT source_name) AS source_count
    FROM keyed_store
    WHERE non_blank(title) IS NOT NULL
    GROUP BY article_key
) g JOIN news_store ON ingest_seq = first_seq
WHERE url_count >= 2
