-- Every array element with the table's columns; what is absent or invalid is null.
WITH elements AS (
    SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1) AS element
    FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$[*]') AS items FROM (${listings}))
), timed AS (
    SELECT *, [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
                    THEN TRY_CAST(text[:19] AS TIMESTAMP) END
               FOR text IN [(item ->> '$.created_at'), (item ->> '$.updated_at')]] AS times
    FROM elements
)
SELECT * EXCLUDE (times),
       CASE WHEN json_type(item, '$.id') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS project_name,
       CASE WHEN json_type(item, '$.html_url') = 'VARCHAR' THEN item ->> '$.html_url' END AS url,
       times[1] AS created, times[2] AS updated
FROM timed
