SELECT ticker, period, date_trunc(period, trade_day)::DATE AS period_start,
       arg_min(openn, trade_day) AS openn, max(high) AS high, min(low) AS low,
       arg_max(close, trade_day) AS close,
       (arg_max(close, trade_day) - arg_min(openn, trade_day))::DECIMAL(10,2) AS difference,
       count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM (${daily_bars}))
GROUP BY ticker, period, period_start
