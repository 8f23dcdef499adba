WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ticker, trade_day, close::DOUBLE AS price, row_number() OVER days AS place,
           (close - lag(close) OVER days)::DOUBLE AS change
    FROM (${daily_bars})
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
), smoothed(ticker, trade_day, place, ema_12, ema_26, gain, loss) AS (
    SELECT ticker, trade_day, place, price, price, NULL::DOUBLE, NULL::DOUBLE
    FROM bars
    WHERE place = 1
    UNION ALL
    SELECT bars.ticker, bars.trade_day, bars.place,
           (2 * price + 11 * ema_12) / 13,
           (2 * price + 25 * ema_26) / 27,
           coalesce((greatest(change, 0) + 13 * gain) / 14, greatest(change, 0)),
           coalesce((greatest(-change, 0) + 13 * loss) / 14, greatest(-change, 0))
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.place = smoothed.place + 1
)
SELECT ticker, trade_day, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS strength
FROM smoothed
