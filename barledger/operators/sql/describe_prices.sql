WITH measured AS (
    SELECT ticker, unnest(['open', 'high', 'low', 'close', 'difference']) AS measure,
           unnest([open, high, low, close, close - open]) AS value
    FROM raw_prices
), finite AS (
    SELECT ticker, measure, CASE WHEN isfinite(value) THEN value END AS x FROM measured
)
SELECT ticker, measure, count(x) AS value_count, count(*) - count(x) AS skipped, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM finite
GROUP BY GROUPING SETS ((ticker, measure), (measure))
