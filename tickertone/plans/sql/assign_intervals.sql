-- uses: english_articles, search_intervals
SELECT article_id, interval_idx, from_date, to_date, published_time
FROM english_articles JOIN search_intervals ON published_time::DATE BETWEEN from_date AND to_date
