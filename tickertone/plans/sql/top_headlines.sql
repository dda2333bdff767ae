-- uses: ticker_days
WITH ranked AS (
    SELECT *, label_of(sentiment_score) AS side, lower(non_blank(title)) AS headline,
           row_number() OVER (ORDER BY abs(sentiment_score) DESC, published_time DESC, ingest_seq) AS place
    FROM ticker_days
    WHERE window_days <= 7 AND abs(sentiment_score) >= 0.05 AND headline IS NOT NULL
)
SELECT ticker, side, row_number() OVER (PARTITION BY ticker, side ORDER BY place)::INT AS headline_rank,
       ingest_seq, title, url, sentiment_score
FROM (SELECT * FROM ranked QUALIFY place = min(place) OVER (PARTITION BY ticker, side, headline))
QUALIFY headline_rank <= 3
