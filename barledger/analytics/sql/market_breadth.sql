SELECT trade_day, scope, name, count(*) FILTER (difference > 0) AS risers,
       count(*) FILTER (difference < 0) AS fallers, count(*) FILTER (difference = 0) AS unchanged,
       median(move) AS median_move
FROM (
    SELECT *, unnest(['market', 'exchange', 'sector']) AS scope,
           unnest(['all', exchange, sector]) AS name
    FROM (${daily_bars}) LEFT JOIN tickers USING (ticker)
)
GROUP BY trade_day, scope, name
