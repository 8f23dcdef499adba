WITH stored AS (
    SELECT * FROM price_snapshots WHERE process_date = '2023-07-28'
), candidates AS (
    SELECT ticker, openn, high, low, close, date, difference, process_date
    FROM (${landed_in_cents})
    WHERE process_date = '2023-07-28' AND in_year
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT * FROM stored
UNION ALL
SELECT * FROM candidates ANTI JOIN stored USING (ticker, date)
