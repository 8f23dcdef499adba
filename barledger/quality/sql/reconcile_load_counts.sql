WITH expected AS (
    SELECT ticker, process_date, count(*) AS landed FROM (${landed_snapshots}) GROUP BY ALL
), stored AS (
    SELECT ticker, process_date, count(*) AS held FROM price_snapshots GROUP BY ALL
)
SELECT ticker, process_date, coalesce(landed, 0) AS expected_rows, coalesce(held, 0) AS stored_rows,
       CASE WHEN held = landed THEN 'ok'
            WHEN held IS NULL THEN 'not_loaded'
            WHEN landed IS NULL THEN 'not_landed'
            WHEN held < landed THEN 'short'
            ELSE 'surplus' END AS status
FROM expected FULL JOIN stored USING (ticker, process_date)
