SELECT run_id, ticker,
       CASE WHEN coalesce(process_date, '') = '' THEN make_timestamp(epoch_us(triggered_at))::DATE
            WHEN regexp_full_match(process_date, '\d{4}-\d\d?-\d\d?') AND process_date >= '0001'
            THEN TRY_CAST(process_date AS DATE)
       END AS process_day
FROM run_parameters
