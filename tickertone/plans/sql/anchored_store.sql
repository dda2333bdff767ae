-- uses: dated_store
SELECT *, published_time::DATE AS news_day, max(published_time) OVER () AS anchor_time,
       CASE WHEN published_time >= anchor_time - INTERVAL 24 HOUR THEN 1
            WHEN published_time >= anchor_time - INTERVAL 168 HOUR THEN 7
            WHEN published_time >= anchor_time - INTERVAL 720 HOUR THEN 30 END AS window_days
FROM dated_store
