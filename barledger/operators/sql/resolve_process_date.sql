SELECT run_id, ticker, process_day AS process_date FROM (${resolved_requests})
