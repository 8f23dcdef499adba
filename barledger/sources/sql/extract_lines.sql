-- Every extract with its header's names and its further lines, split into cells.
SELECT extract_id, ticker, fetched_at, string_split(lower(lines[1]), ',') AS header,
       [string_split(line, ',') FOR line IN lines[2:]] AS data
FROM (
    SELECT *, [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines
    FROM price_extracts
)
