-- Every array element with its first fault as [field, reason], or null.
SELECT *,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN [NULL, 'not_object']
            WHEN json_type(item, '$.id') IS NULL THEN ['id', 'missing']
            WHEN id IS NULL AND json_type(item, '$.id') <> 'NULL' THEN ['id', 'bad_value']
            WHEN json_type(item, '$.name') IS NULL THEN ['name', 'missing']
            WHEN json_type(item, '$.name') NOT IN ('NULL', 'VARCHAR') THEN ['name', 'bad_value']
            WHEN length(project_name) > 255 THEN ['name', 'too_long']
            WHEN json_type(item, '$.html_url') IS NULL THEN ['html_url', 'missing']
            WHEN json_type(item, '$.html_url') NOT IN ('NULL', 'VARCHAR')
                THEN ['html_url', 'bad_value']
            WHEN length(url) > 500 THEN ['html_url', 'too_long']
            WHEN json_type(item, '$.created_at') IS NULL THEN ['created_at', 'missing']
            WHEN created IS NULL AND json_type(item, '$.created_at') <> 'NULL'
                THEN ['created_at', 'bad_value']
            WHEN json_type(item, '$.updated_at') IS NULL THEN ['updated_at', 'missing']
            WHEN updated IS NULL AND json_type(item, '$.updated_at') <> 'NULL'
                THEN ['updated_at', 'bad_value']
       END AS fault
FROM (${listing_elements})
