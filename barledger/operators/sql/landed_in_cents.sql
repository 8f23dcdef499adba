-- Every landed row in cents. Casting through text rounds a double as it is written.
SELECT *, TRY_CAST(close - openn AS DECIMAL(10,2)) AS difference,
       day > process_day - INTERVAL 12 MONTH AND day <= process_day AS in_year
FROM (
    SELECT row_id, fetch_id, fetched_at, ticker, process_date AS process_day,
           process_date::VARCHAR AS process_date,
           TRY_CAST(r.open::VARCHAR AS DECIMAL(10,2)) AS openn,
           TRY_CAST(r.high::VARCHAR AS DECIMAL(10,2)) AS high,
           TRY_CAST(r.low::VARCHAR AS DECIMAL(10,2)) AS low,
           TRY_CAST(r.close::VARCHAR AS DECIMAL(10,2)) AS close,
           TRY_CAST((r.close - r.open)::VARCHAR AS DECIMAL(10,2)) AS raw_difference,
           isfinite(r.close) AS finite_close,
           make_timestamp(epoch_us(r.date)) AS date,
           make_timestamp(epoch_us(r.date))::DATE AS day
    FROM raw_prices AS r
)
