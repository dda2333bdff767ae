-- uses: returned_articles
SELECT news_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sighting_count,
       count(DISTINCT run_id) AS run_count
FROM returned_articles
GROUP BY news_id
