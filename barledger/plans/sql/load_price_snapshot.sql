SELECT * FROM price_snapshots WHERE process_date IS DISTINCT FROM '2023-07-28'
UNION ALL
SELECT * FROM (${landed_snapshots}) WHERE process_date = '2023-07-28'
