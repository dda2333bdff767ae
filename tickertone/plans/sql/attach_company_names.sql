SELECT upper(w.symbol) AS ticker, min(ticker_ord) AS ticker_ord, long_name, short_name
FROM watchlist w LEFT JOIN companies c ON c.symbol = upper(w.symbol)
GROUP BY ALL
