WITH closes AS (
    SELECT ticker, date_trunc('month', trade_day)::DATE AS month,
           (arg_max(close, trade_day) * 100)::BIGINT AS cents
    FROM (${daily_bars})
    GROUP BY ALL
), ranked AS (
    SELECT months.month, formed.ticker, coalesce(held.cents / formed.cents, 1) AS factor,
           count(*) OVER (PARTITION BY months.month) AS n,
           row_number() OVER (
               PARTITION BY months.month
               ORDER BY formed.cents * 1000000000000000000000::HUGEINT // past.cents, formed.ticker
           ) AS r
    FROM (SELECT DISTINCT month FROM closes) AS months
    JOIN closes AS formed ON formed.month = months.month - INTERVAL 1 MONTH
    JOIN closes AS past
      ON past.ticker = formed.ticker AND past.month = months.month - INTERVAL 4 MONTH
    LEFT JOIN closes AS held ON held.ticker = formed.ticker AND held.month = months.month
), placed AS (
    SELECT *, ((5 * r + n - 1) // n)::INT AS portfolio FROM ranked
)
SELECT own.month AS month_start, own.portfolio, count(*) AS members,
       count(*) - count(earlier.ticker) AS entrants, avg(own.factor) AS month_factor,
       product(avg(own.factor)) OVER (PARTITION BY own.portfolio ORDER BY own.month) AS growth
FROM placed AS own
LEFT JOIN placed AS earlier
  ON earlier.ticker = own.ticker AND earlier.portfolio = own.portfolio
 AND earlier.month = own.month - INTERVAL 1 MONTH
GROUP BY own.month, own.portfolio
