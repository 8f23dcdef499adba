SELECT DISTINCT row_id, ticker, openn, high, low, close, date, difference, process_date
FROM (${landed_in_cents})
