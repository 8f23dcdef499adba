WITH expected AS (
    SELECT ticker, trade_day, EXISTS (
        SELECT 1 FROM price_snapshots AS stored
        WHERE stored.ticker = tickers.ticker AND date::DATE = trade_day AND close IS NOT NULL
    ) AS priced
    FROM tickers JOIN (SELECT DISTINCT * FROM trading_days) USING (exchange)
    WHERE trade_day BETWEEN greatest(listed_on, DATE '2022-07-29')
                        AND least(delisted_on, DATE '2023-07-28')
), numbered AS (
    SELECT *, sum(priced::INT) OVER (PARTITION BY ticker ORDER BY trade_day) AS priced_before,
           max(trade_day) OVER (PARTITION BY ticker) AS final_day
    FROM expected
)
SELECT ticker, min(trade_day) AS first_day, max(trade_day) AS last_day, count(*) AS missing_days,
       bool_or(trade_day = final_day) AS stale
FROM numbered
WHERE NOT priced
GROUP BY ticker, priced_before
