-- The snapshot rows that the landed prices make.
SELECT ticker, openn, high, low, close, date, difference, process_date
FROM (${landed_in_cents})
WHERE in_year
