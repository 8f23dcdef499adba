WITH factors AS (
    SELECT *, product(link) OVER (PARTITION BY ticker ORDER BY process_date DESC) AS factor
    FROM (${snapshot_links})
)
SELECT ticker, date, process_date, close, factor, close * factor AS adjusted_close
FROM (${stored_closes}) JOIN factors USING (ticker, process_date)
WHERE close > 0
QUALIFY process_date = max(process_date) OVER (PARTITION BY ticker, date)
