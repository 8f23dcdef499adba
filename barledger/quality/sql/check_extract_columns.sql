SELECT extract_id, ticker,
       coalesce(len(header), 0)::INT AS column_count,
       coalesce(len(data), 0)::INT AS data_lines,
       coalesce(len([1 FOR cells IN data IF len(cells) <> len(header)]), 0)::INT AS ragged_lines,
       CASE WHEN header IS NULL THEN 'no_body'
            WHEN column_count <> 8 THEN 'wrong_count'
            WHEN header <> ['open', 'high', 'low', 'close', 'volume', 'dividends', 'splits', 'date']
                THEN 'wrong_names'
            WHEN data_lines = 0 THEN 'no_rows'
            WHEN ragged_lines > 0 THEN 'ragged'
            ELSE 'ok' END AS verdict
FROM (${extract_lines})
