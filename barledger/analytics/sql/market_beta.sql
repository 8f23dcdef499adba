SELECT ticker, count(*) AS bars,
       CASE WHEN max(market) > min(market) THEN regr_slope(move, market) END AS beta,
       CASE WHEN max(market) > min(market) THEN regr_intercept(move, market) END AS alpha,
       CASE WHEN max(market) > min(market) AND max(move) > min(move)
            THEN corr(move, market) END AS correlation
FROM (SELECT *, avg(move) OVER (PARTITION BY trade_day) AS market FROM (${daily_bars}))
GROUP BY ticker
HAVING bars >= 60
