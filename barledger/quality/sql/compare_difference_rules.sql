SELECT ticker,
       count(*) FILTER (difference = raw_difference) AS equal_rows,
       count(*) FILTER (difference > raw_difference) AS above_rows,
       count(*) FILTER (difference < raw_difference) AS below_rows,
       count(*) FILTER ((difference IS NULL) <> (raw_difference IS NULL)) AS one_null_rows,
       count(*) FILTER (difference IS NULL AND raw_difference IS NULL) AS both_null_rows,
       coalesce(sum(difference - raw_difference), 0)::DECIMAL(20,2) AS net_gap
FROM (${landed_in_cents})
GROUP BY ticker
