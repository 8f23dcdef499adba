SELECT process_date, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS row_count, count(*) FILTER (isfinite(close) IS NOT TRUE) AS bad_closes,
       count(*) FILTER (delay > 3600) AS late_rows, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM raw_prices)
GROUP BY process_date, hour_start
