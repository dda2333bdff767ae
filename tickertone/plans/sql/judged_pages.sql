-- Each landed page once, with its parsed reply and its outcome.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reply,
       CASE WHEN reply IS NULL OR http_status IS NULL THEN 'error'
            WHEN http_status = 200 THEN 'ok'
            WHEN http_status = 429 OR contains(reply ->> 'code', 'rateLimited')
                OR contains(reply ->> 'message', 'rateLimited') THEN 'rate_limited'
            ELSE 'error' END AS outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(reply, '$.articles'), 0)::INT END AS article_count
FROM (SELECT DISTINCT * FROM response_pages)
