WITH newest AS (
    SELECT * FROM (${landed_in_cents})
    QUALIFY rank() OVER (
        PARTITION BY ticker, process_day ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
), extracts AS (
    SELECT ticker, process_date, count(*) AS extracted FROM newest WHERE in_year GROUP BY ALL
), stored AS (
    SELECT ticker, process_date, count(*) AS held FROM price_snapshots GROUP BY ALL
), requests AS (
    SELECT run_id, ticker, process_day::VARCHAR AS process_date FROM (${resolved_requests})
)
SELECT run_id, ticker, process_date,
       CASE WHEN process_date IS NULL THEN 'bad_date'
            WHEN extracted IS NULL THEN 'empty'
            ELSE 'loaded' END AS outcome,
       coalesce(extracted, held, 0) AS stored_rows
FROM requests
LEFT JOIN extracts USING (ticker, process_date)
LEFT JOIN stored USING (ticker, process_date)
