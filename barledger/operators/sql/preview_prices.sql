SELECT ticker, fetch_id,
       row_number() OVER (
           PARTITION BY ticker, fetch_id ORDER BY date NULLS LAST, row_id
       )::INT AS row_no,
       row_id, date, open, high, low, close
FROM (SELECT DISTINCT * FROM raw_prices)
QUALIFY row_no <= 5
