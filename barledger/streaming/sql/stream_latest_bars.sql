SELECT ticker, openn, high, low, close, date, difference, row_id, fetched_at
FROM (${landed_in_cents})
WHERE date IS NOT NULL AND finite_close
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, fetched_at DESC, row_id DESC) = 1
