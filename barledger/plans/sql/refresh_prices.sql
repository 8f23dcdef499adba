SELECT ticker, openn, high, low, close, date, raw_difference AS difference
FROM (${landed_in_cents})
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
