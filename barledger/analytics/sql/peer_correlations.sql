WITH moves AS (
    SELECT ticker, industry, trade_day, move FROM (${daily_bars}) JOIN tickers USING (ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, industry, count(*) AS shared_days,
       CASE WHEN max(a.move) > min(a.move) AND max(b.move) > min(b.move)
            THEN corr(a.move, b.move) END AS correlation
FROM moves AS a JOIN moves AS b USING (industry, trade_day)
WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, industry
HAVING shared_days >= 60
