SELECT DISTINCT ticker, make_timestamp(epoch_us(date))::DATE AS trade_day,
       if(close > open, 'up', 'down') AS direction, company, sector
FROM raw_prices LEFT JOIN tickers USING (ticker)
WHERE date IS NOT NULL AND isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
  AND (close / open >= 1.05e0 OR close / open <= 0.95e0)
