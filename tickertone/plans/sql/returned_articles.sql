-- uses: judged_pages
WITH lists AS (
    SELECT * EXCLUDE (body, reply), json_extract(reply, '$.articles[*]') AS articles
    FROM judged_pages WHERE outcome = 'ok'
), elements AS (
    SELECT * EXCLUDE (articles), unnest(articles) AS article, generate_subscripts(articles, 1) - 1 AS pos FROM lists
)
SELECT run_id, ticker_ord, interval_idx, page_no, pos::INT AS pos, upper(symbol) AS ticker,
       article ->> '$.source.name' AS source_name, article ->> 'author' AS author, article ->> 'title' AS title,
       article ->> 'description' AS description, article ->> 'url' AS url,
       article ->> 'publishedAt' AS published_at, article ->> 'content' AS content_snippet, fetched_at,
       sha256(concat(upper(ticker), '|', strip(url), '|', strip(published_at))) AS news_id,
       sha256(concat(upper(strip(ticker)), '|', lower(strip(title)), '|', strip(published_at))) AS article_key
FROM elements
