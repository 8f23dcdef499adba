SELECT * FROM price_snapshots
UNION ALL
SELECT ticker,
       TRY_CAST(numbers[1] AS DECIMAL(10,2)) AS openn,
       TRY_CAST(numbers[2] AS DECIMAL(10,2)),
       TRY_CAST(numbers[3] AS DECIMAL(10,2)),
       TRY_CAST(numbers[4] AS DECIMAL(10,2)) AS close,
       make_timestamp(epoch_us(times[8])),
       TRY_CAST(close - openn AS DECIMAL(10,2)),
       make_timestamp(epoch_us(fetched_at))::DATE::VARCHAR
FROM (${extract_cells})
WHERE header = ['open', 'high', 'low', 'close', 'volume', 'dividends', 'splits', 'date']
