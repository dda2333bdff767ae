-- uses: english_articles
SELECT * FROM english_articles WHERE published_time::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
