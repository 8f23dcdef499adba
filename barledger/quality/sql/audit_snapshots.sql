SELECT ticker, process_date, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) - count(DISTINCT [date]) AS repeated_rows,
       count(*) FILTER (strftime(date, '%Y-%m-%d') > process_date) AS future_rows,
       count(*) FILTER (openn + high + low + close + difference IS NULL OR date IS NULL)
           AS incomplete_rows,
       count(*) FILTER (difference <> close - openn) AS wrong_differences
FROM price_snapshots
GROUP BY ticker, process_date
