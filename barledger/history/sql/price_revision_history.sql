WITH marked AS (
    SELECT *, close IS DISTINCT FROM
              lag(close) OVER (PARTITION BY ticker, date ORDER BY process_date) AS starts
    FROM (${stored_closes})
), numbered AS (
    SELECT *,
           sum(starts::INT) OVER (PARTITION BY ticker, date ORDER BY process_date)::INT AS version
    FROM marked
)
SELECT ticker, date, version, close, min(process_date) AS valid_from,
       lead(min(process_date)) OVER (PARTITION BY ticker, date ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY ticker, date, version, close
