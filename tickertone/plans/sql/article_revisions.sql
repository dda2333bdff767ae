-- uses: dedup_by_news_id, fetched_batches
WITH latest AS (
    SELECT * FROM fetched_batches
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY run_id DESC, ticker_ord, interval_idx, pos) = 1
), fields AS (
    SELECT news_id, unnest(['title', 'description', 'content_snippet']) AS field_name, ingest_seq, run_id,
           unnest([s.title, s.description, s.content_snippet]) AS stored_text,
           unnest([f.title, f.description, f.content_snippet]) AS fetched_text
    FROM dedup_by_news_id s JOIN latest f USING (news_id)
)
SELECT * FROM fields WHERE stored_text IS DISTINCT FROM fetched_text
