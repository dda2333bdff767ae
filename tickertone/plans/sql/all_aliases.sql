-- The aliases that each watched or known symbol has as a ticker.
-- uses: company_base_names
SELECT DISTINCT ticker, alias, ticker IN (SELECT upper(symbol) FROM watchlist) AS watched
FROM (
    SELECT ticker, unnest([ticker, replace(ticker, '.', ''), split_part(ticker, '.', 1)]) AS alias
    FROM (SELECT upper(symbol) AS ticker FROM watchlist UNION SELECT symbol FROM companies)
    UNION ALL
    SELECT symbol, unnest([clean_name, base_name, replace(base_name, ' ', '')]) FROM company_base_names
)
WHERE alias <> ''
