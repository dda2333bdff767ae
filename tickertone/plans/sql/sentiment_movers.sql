-- uses: ticker_days
WITH movers AS (
    SELECT ticker, count(recent) AS recent_count, count(earlier) AS earlier_count,
           exact_mean(recent) AS recent_avg, exact_mean(earlier) AS earlier_avg,
           (round(recent_avg * 1000) - round(earlier_avg * 1000)) / 1000 AS shift
    FROM (
        SELECT ticker, CASE WHEN window_days <= 7 THEN sentiment_score END AS recent,
               CASE WHEN window_days = 30 THEN sentiment_score END AS earlier
        FROM ticker_days
    )
    GROUP BY ticker
    HAVING recent_count >= 3 AND earlier_count >= 3
)
SELECT *, row_number() OVER (ORDER BY abs(shift) DESC, ticker) AS mover_rank FROM movers
