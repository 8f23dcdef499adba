SELECT *, CASE WHEN count(daily_return) OVER recent = 20
               THEN stddev_samp(daily_return) OVER recent * sqrt(252) END AS volatility
FROM (
    SELECT ticker, trade_day, (openn - lag(close) OVER days)::DECIMAL(10,2) AS overnight_gap,
           (close - lag(close) OVER days) / (lag(close) OVER days)::DOUBLE AS daily_return
    FROM (${daily_bars})
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
)
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_day ROWS 19 PRECEDING)
