-- uses: judged_pages
SELECT run_id, ticker_ord, interval_idx, page_no, outcome,
       CASE WHEN outcome <> 'ok' AND json_type(reply, '$.code') = 'VARCHAR' THEN reply ->> 'code' END AS error_code,
       article_count
FROM judged_pages
