WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS article_count
    FROM (SELECT DISTINCT ticker, non_blank(url) AS link FROM news_store WHERE link IS NOT NULL)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_count,
       shared_count / (a.article_count + b.article_count - shared_count) AS overlap
FROM postings a JOIN postings b ON a.link = b.link AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.article_count, b.article_count
