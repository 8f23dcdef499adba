WITH listed AS (
    SELECT DISTINCT *, [p FOR p IN [open, high, low, close] IF p IS NOT NULL] AS present,
           [p FOR p IN [open, high, low, close] IF isfinite(p)] AS finite
    FROM raw_prices
)
SELECT row_id, ticker, concat_ws(',',
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN make_timestamp(epoch_us(date))::DATE > process_date THEN 'future_date' END,
    CASE WHEN len(present) < 4 THEN 'null_price' END,
    CASE WHEN len(finite) < len(present) THEN 'not_finite' END,
    CASE WHEN greatest(list_max(finite), -list_min(finite)) >= 99999999.995e0 THEN 'overflow' END,
    CASE WHEN list_min(finite) <= 0 THEN 'not_positive' END,
    CASE WHEN len(finite) = 4 AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
         THEN 'out_of_range' END
) AS reasons
FROM listed
WHERE reasons <> ''
