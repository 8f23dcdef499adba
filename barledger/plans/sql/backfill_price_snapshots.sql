SELECT ticker, openn, high, low, close, date, difference, wanted::VARCHAR AS process_date
FROM (
    SELECT *, unnest(['2023-07-07', '2023-07-08', '2023-07-09'])::DATE AS wanted
    FROM (${newest_landed_bars})
) AS bar
WHERE day > wanted - INTERVAL 12 MONTH AND day <= wanted
  AND NOT EXISTS (
      SELECT 1 FROM price_snapshots AS stored
      WHERE stored.ticker = bar.ticker AND stored.process_date = bar.wanted::VARCHAR
  )
