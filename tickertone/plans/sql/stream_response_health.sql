-- uses: judged_pages
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited_count,
       count(*) FILTER (outcome = 'error') AS error_count,
       coalesce(sum(p.article_count), 0)::BIGINT AS article_count,
       count(*) FILTER (p.article_count >= 100) AS full_count
FROM judged_pages p
GROUP BY hour_start
