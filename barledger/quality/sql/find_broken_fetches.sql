WITH fetches AS (
    SELECT ticker, fetched_at, fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
           list(make_timestamp(epoch_us(date))::DATE) AS days,
           rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM raw_prices
    GROUP BY ticker, fetched_at, fetch_id
), calendars AS (
    SELECT DISTINCT exchange AS calendar, trade_day FROM trading_days
    UNION ALL
    SELECT NULL, trade_day FROM trading_days
    GROUP BY trade_day
    HAVING count(DISTINCT exchange) = (SELECT count(DISTINCT exchange) FROM trading_days)
), placed AS (
    SELECT *, if(exchange IN (SELECT calendar FROM calendars), exchange, NULL) AS known_exchange
    FROM fetches LEFT JOIN tickers USING (ticker)
)
SELECT ticker, fetched_at, fetch_id, count(*) AS expected_sessions,
       count(*) FILTER (list_contains(days, trade_day)) AS fetched_sessions, age = 1 AS is_newest
FROM placed JOIN calendars ON calendar IS NOT DISTINCT FROM known_exchange
WHERE trade_day > fetch_day - INTERVAL 12 MONTH AND trade_day < fetch_day
  AND trade_day BETWEEN coalesce(listed_on, trade_day) AND coalesce(delisted_on, trade_day)
GROUP BY ticker, fetched_at, fetch_id, age
HAVING fetched_sessions < 0.9e0 * expected_sessions
