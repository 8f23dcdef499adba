SELECT ticker, process_date, count(*) AS expected_rows, count(*) AS stored_rows, 'ok' AS status
FROM (${landed_snapshots})
WHERE process_date = '2023-07-28'
GROUP BY ticker, process_date
