WITH marked AS (
    SELECT *, ['down', 'flat', 'up'][sign(difference) + 2] AS direction,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_day)
           - row_number() OVER (PARTITION BY ticker, sign(difference) ORDER BY trade_day) AS streak
    FROM (${daily_bars})
)
SELECT ticker, direction, count(*) OVER (PARTITION BY ticker, direction) AS streaks,
       count(*) AS bars, min(trade_day) AS first_day, max(trade_day) AS last_day,
       sum(difference)::DECIMAL(20,2) AS total_difference
FROM marked
GROUP BY ticker, direction, streak
QUALIFY row_number() OVER (PARTITION BY ticker, direction ORDER BY bars DESC, first_day) = 1
