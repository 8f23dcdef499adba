SELECT ticker, count(dividend) AS dividends, count(split) AS splits,
       coalesce(sum(dividend), 0) AS dividend_total, coalesce(product(split), 1) AS split_factor,
       max(day) FILTER (dividend > 0 OR split > 0) AS last_action_day,
       dividend_total / arg_max(price, day) AS dividend_yield
FROM (${daily_actions})
WHERE day BETWEEN '2022-07-29' AND '2023-07-28'
GROUP BY ticker
HAVING dividends + splits > 0
