-- uses: with_highlight
SELECT published_time, ticker, source_name, author, title, description, s.sentiment_score, sentiment_label, url,
       ingest_seq, content_snippet, news_id, stored_at, highlight,
       row_number() OVER (ORDER BY ticker NULLS LAST, published_time DESC NULLS LAST, ingest_seq) AS list_position
FROM dated_store s JOIN with_highlight USING (ingest_seq)
