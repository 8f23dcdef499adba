SELECT run_id, asked.ticker, min(landed_at) AS first_landed_at, count(landed_at) = 0 AS overdue
FROM run_parameters AS asked
LEFT JOIN (SELECT DISTINCT ticker, landed_at FROM raw_prices) AS landed
  ON landed.ticker = asked.ticker
 AND epoch_us(landed_at) BETWEEN epoch_us(triggered_at) AND epoch_us(triggered_at) + 300000000
GROUP BY run_id, asked.ticker
