WITH sums AS (
    SELECT ticker, trade_day,
           sum(close) OVER (days ROWS 19 PRECEDING) AS sum_20,
           sum(close) OVER (days ROWS 49 PRECEDING) AS sum_50
    FROM (${daily_bars})
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
    QUALIFY row_number() OVER days >= 50
)
SELECT ticker, trade_day, if(sum_20 * 50 > sum_50 * 20, 'up', 'down') AS direction,
       sum_20::DOUBLE / 20 AS mean_20, sum_50::DOUBLE / 50 AS mean_50
FROM sums
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_day)
