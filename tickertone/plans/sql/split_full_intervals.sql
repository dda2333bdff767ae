-- uses: tagged_articles
WITH RECURSIVE pairs AS (
    SELECT ticker, published_time FROM tagged_articles
    WHERE published_time >= TIMESTAMP '2025-03-01' AND published_time < TIMESTAMP '2025-03-31'
), windows AS (
    SELECT ticker, TIMESTAMP '2025-03-01' + to_days(5 * place) AS window_start, 432000 AS width, 0 AS split_depth
    FROM (SELECT ticker, unnest(range(6))::INT AS place FROM (SELECT DISTINCT ticker FROM pairs))
    UNION ALL
    SELECT ticker, unnest([window_start, window_start + to_seconds(width // 2)]),
           unnest([width // 2, width - width // 2]), split_depth + 1
    FROM windows w
    WHERE width > 1 AND 100 < (
        SELECT count(*) FROM pairs p
        WHERE p.ticker = w.ticker AND published_time >= window_start
          AND published_time < window_start + to_seconds(width))
)
SELECT w.ticker, window_start, window_start + to_seconds(width) AS window_end, split_depth,
       count(published_time) AS article_count
FROM windows w LEFT JOIN pairs p
    ON p.ticker = w.ticker AND published_time >= window_start AND published_time < window_start + to_seconds(width)
GROUP BY w.ticker, window_start, width, split_depth
HAVING width = 1 OR article_count <= 100
