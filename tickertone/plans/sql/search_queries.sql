-- uses: company_aliases
SELECT ticker_ord, upper(symbol) AS ticker,
       coalesce(string_agg(CASE WHEN contains(term, ' ') THEN '"' || term || '"' ELSE term END, ' OR '
           ORDER BY alias_no), upper(symbol)) AS search_query
FROM watchlist LEFT JOIN (SELECT *, non_blank(alias) AS term FROM company_aliases) a ON a.ticker = upper(symbol)
GROUP BY ticker_ord, symbol
