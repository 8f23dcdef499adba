SELECT ticker, date, row_id, open, high, low, close
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, row_id DESC) = 1
