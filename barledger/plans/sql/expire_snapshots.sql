SELECT ticker, process_date, count(*) AS rows_before,
       CASE WHEN ticker IS NULL OR process_date IS NULL
              OR rank() OVER (PARTITION BY ticker ORDER BY process_date DESC NULLS LAST) <= 2
              OR process_date = max(process_date) OVER (PARTITION BY ticker, process_date[:7])
            THEN count(*) ELSE 0 END AS rows_after
FROM price_snapshots
GROUP BY ticker, process_date
