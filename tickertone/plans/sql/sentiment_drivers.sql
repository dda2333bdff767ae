-- uses: stored_texts as texts, token_contributions
WITH sums AS (
    SELECT ticker, token, count(*) AS occurrences, count(DISTINCT id) AS article_count,
           sum(contribution)::DECIMAL(30, 16) * 10000 AS units
    FROM token_contributions JOIN news_store ON id = ingest_seq
    WHERE ticker IS NOT NULL
    GROUP BY ticker, token
)
SELECT ticker, token, occurrences, article_count, round_even(units, 0)::BIGINT / 10000 AS contribution,
       row_number() OVER (PARTITION BY ticker ORDER BY abs(contribution) DESC, token)::INT AS driver_rank
FROM sums
QUALIFY driver_rank <= 10
