WITH closes AS (${stored_closes}),
steps AS (
    SELECT ticker, process_date,
           lag(process_date) OVER (PARTITION BY ticker ORDER BY process_date)
               AS previous_process_date
    FROM (SELECT DISTINCT ticker, process_date FROM closes)
    QUALIFY previous_process_date IS NOT NULL
), newer AS (
    SELECT steps.*, date, close AS new_close FROM steps JOIN closes USING (ticker, process_date)
), older AS (
    SELECT steps.*, date, close AS old_close
    FROM steps JOIN closes
      ON closes.ticker = steps.ticker AND closes.process_date = previous_process_date
)
SELECT ticker, process_date, date, previous_process_date,
       CASE WHEN old_close IS NULL THEN 'added'
            WHEN new_close IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_close, new_close
FROM newer FULL JOIN older USING (ticker, process_date, date, previous_process_date)
WHERE old_close IS DISTINCT FROM new_close
