WITH ratios AS (
    SELECT *, close::DOUBLE / lag(close) OVER (PARTITION BY ticker ORDER BY trade_day) AS ratio
    FROM (${daily_bars})
), days AS (
    SELECT sector, trade_day, count(*) AS members, geomean(ratio) AS day_factor
    FROM ratios JOIN tickers USING (ticker)
    WHERE sector IS NOT NULL AND ratio IS NOT NULL
    GROUP BY sector, trade_day
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY sector ORDER BY trade_day) AS index_level
FROM days
