SELECT * FROM (${landed_in_cents})
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, row_id DESC) = 1
