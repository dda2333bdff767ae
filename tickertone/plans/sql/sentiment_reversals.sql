-- uses: upsert_daily_sentiment as daily
WITH labelled AS (
    SELECT ticker, news_day, avg_sentiment, label_of(avg_sentiment) AS new_label
    FROM daily WHERE abs(avg_sentiment) >= 0.05
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY news_day)
              - row_number() OVER (PARTITION BY ticker, new_label ORDER BY news_day) AS streak
    FROM labelled
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, new_label, streak) AS streak_length FROM streaks
)
SELECT ticker, news_day, new_label, avg_sentiment, lag(news_day) OVER w AS previous_day,
       lag(streak_length) OVER w AS streak_days
FROM sized
WINDOW w AS (PARTITION BY ticker ORDER BY news_day)
QUALIFY lag(new_label) OVER w <> new_label
