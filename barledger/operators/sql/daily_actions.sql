SELECT ticker, make_timestamp(epoch_us(date))::DATE AS day,
       CASE WHEN isfinite(d) AND d > 0 THEN d END AS dividend,
       CASE WHEN isfinite(s) AND s > 0 THEN s END AS split,
       CASE WHEN isfinite(close) AND close > 0 THEN close END AS price
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY fetched_at DESC, row_id DESC) = 1
