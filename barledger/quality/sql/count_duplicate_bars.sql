SELECT process_date, ticker, sum(copies)::BIGINT AS row_count, sum(ids)::BIGINT AS distinct_rows,
       count(*) AS distinct_dates, count(*) FILTER (versions > 1) AS conflicting_dates
FROM (
    SELECT process_date, ticker, date, count(*) AS copies, count(DISTINCT row_id) AS ids,
           count(DISTINCT [open + 0, high + 0, low + 0, close + 0]) AS versions
    FROM raw_prices
    GROUP BY ALL
)
GROUP BY process_date, ticker
