-- The fetched rows that enter the table earlier_store when the runs are applied one at a time.
-- uses: fetched_batches
WITH RECURSIVE offers AS (
    SELECT *, dense_rank() OVER (ORDER BY run_id) AS run_no,
           row_number() OVER (ORDER BY run_id, ticker_ord, interval_idx, pos) AS turn
    FROM fetched_batches
), first_offers AS (
    SELECT run_no, turn, news_id, article_key FROM offers
    QUALIFY turn = min(turn) OVER (PARTITION BY run_no, news_id)
), taken AS (
    SELECT 0::BIGINT AS run_no, NULL::BIGINT AS turn, news_id, article_key
    FROM (SELECT news_id, article_key FROM earlier_store UNION ALL SELECT 'start', 'start')
    UNION ALL
    SELECT * FROM (
        SELECT run_no + 1, turn, news_id, article_key FROM taken
        WHERE run_no < (SELECT max(run_no) FROM first_offers)
        UNION ALL
        SELECT * FROM first_offers
        WHERE run_no = (SELECT max(run_no) + 1 FROM taken)
          AND news_id NOT IN (SELECT news_id FROM taken) AND article_key NOT IN (SELECT article_key FROM taken)
        QUALIFY turn = min(turn) OVER (PARTITION BY article_key)
    )
)
SELECT * EXCLUDE (run_no, turn) FROM offers WHERE turn IN (SELECT turn FROM taken)
