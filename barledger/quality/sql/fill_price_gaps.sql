WITH bars AS (${daily_bars}),
sessions AS (
    SELECT ticker, trade_day
    FROM tickers JOIN (SELECT DISTINCT * FROM trading_days) USING (exchange)
    WHERE trade_day <= (SELECT max(bars.trade_day) FROM bars WHERE bars.ticker = tickers.ticker)
)
SELECT sessions.ticker, sessions.trade_day, close, bars.trade_day AS source_day,
       bars.trade_day < sessions.trade_day AS filled
FROM sessions ASOF JOIN bars
  ON sessions.ticker = bars.ticker AND sessions.trade_day >= bars.trade_day
