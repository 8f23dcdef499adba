-- One close per snapshot and date.
SELECT ticker, process_date, date, max(close) AS close
FROM price_snapshots
WHERE ticker IS NOT NULL AND process_date IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
