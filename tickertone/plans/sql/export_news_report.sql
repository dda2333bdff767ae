-- uses: all_news_listing
SELECT if(grouping(ticker) = 1, 'All_News', 'By_Ticker') AS dataset, ticker, count(*) AS row_count,
       min(published_time) AS oldest, max(published_time) AS newest,
       count(*) FILTER (highlight = 'green') AS green_count, count(*) FILTER (highlight = 'red') AS red_count
FROM all_news_listing
GROUP BY ROLLUP (ticker)
HAVING row_count > 0 AND (grouping(ticker) = 1 OR ticker IS NOT NULL)
UNION ALL BY NAME
SELECT 'Summary' AS dataset, count(DISTINCT ticker) AS row_count FROM news_store HAVING count(*) > 0
