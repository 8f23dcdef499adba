SELECT ticker, count(*) AS bars,
       max(high) AS year_high, first(trade_day ORDER BY high DESC, trade_day) AS high_day,
       min(low) AS year_low, first(trade_day ORDER BY low, trade_day) AS low_day,
       arg_max(close, trade_day) AS last_close,
       (last_close - arg_min(close, trade_day)) / arg_min(close, trade_day)::DOUBLE AS year_return,
       max((peak - close) / peak::DOUBLE) AS max_drawdown
FROM (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY trade_day) AS peak
    FROM (${daily_bars})
    WHERE trade_day BETWEEN '2022-07-29' AND '2023-07-28'
)
GROUP BY ticker
