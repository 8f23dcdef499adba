SELECT * FROM price_snapshots WHERE process_date IS DISTINCT FROM '2023-07-28'
