SELECT ticker FROM tickers
EXCEPT
SELECT ticker FROM (${landed_snapshots}) WHERE process_date = '2023-07-28'
