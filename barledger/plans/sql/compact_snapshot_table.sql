SELECT DISTINCT * FROM price_snapshots
