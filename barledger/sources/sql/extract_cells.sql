-- Every line that is as wide as its header, with each cell read as a number and as a time.
SELECT extract_id, ticker, fetched_at, header,
       [CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN cell END
        FOR cell IN cells] AS numbers,
       [CASE WHEN regexp_full_match(
                 cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:[0-5]\d')
             THEN TRY_CAST(cell AS TIMESTAMPTZ) END
        FOR cell IN cells] AS times
FROM (SELECT * EXCLUDE (data), unnest(data) AS cells FROM (${extract_lines}))
WHERE len(cells) = len(header)
