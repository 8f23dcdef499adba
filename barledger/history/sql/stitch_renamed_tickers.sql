WITH RECURSIVE walks(ticker, reached, visited) AS (
    SELECT ticker, ticker, [ticker] FROM tickers
    UNION ALL
    SELECT walks.ticker, successor, list_append(visited, successor)
    FROM walks JOIN tickers ON tickers.ticker = reached
    WHERE NOT list_contains(visited, successor)
), ends AS (
    SELECT ticker, reached, len(visited) - 1 AS steps
    FROM walks
    WHERE reached NOT IN (SELECT ticker FROM tickers WHERE successor IS NOT NULL)
)
SELECT coalesce(reached, ticker) AS current_ticker, trade_day, ticker AS source_ticker,
       coalesce(steps, 0)::INT AS hops, close
FROM (${daily_bars}) LEFT JOIN ends USING (ticker)
QUALIFY row_number() OVER (PARTITION BY current_ticker, trade_day ORDER BY hops, ticker) = 1
