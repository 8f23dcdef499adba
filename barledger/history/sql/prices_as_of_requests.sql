SELECT run_id, asked.ticker, process_day AS as_of, process_date AS snapshot_date, date, close
FROM (${resolved_requests}) AS asked
LEFT JOIN (SELECT * FROM price_snapshots WHERE close IS NOT NULL) AS stored
  ON stored.ticker = asked.ticker AND date::DATE <= process_day
 AND process_date <= process_day::VARCHAR
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY process_date DESC, date DESC, close DESC
) = 1
