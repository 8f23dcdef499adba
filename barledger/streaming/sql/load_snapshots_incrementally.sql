WITH landed AS (${landed_snapshots})
SELECT * FROM landed
UNION ALL
SELECT * FROM price_snapshots ANTI JOIN landed USING (process_date)
