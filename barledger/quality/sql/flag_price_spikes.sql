SELECT ticker, trade_day, close, median_cents / 100 AS median_close
FROM (
    SELECT *, median((close * 100)::DOUBLE) OVER (
        PARTITION BY ticker ORDER BY trade_day ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS median_cents
    FROM (${daily_bars})
)
WHERE close * 100 NOT BETWEEN median_cents / 2 AND median_cents * 2
