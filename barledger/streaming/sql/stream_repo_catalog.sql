SELECT owner, id, project_name, url, created, updated,
       min(fetched_at) OVER (PARTITION BY id) AS first_seen, fetched_at AS last_seen
FROM (${listing_elements})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, element DESC
) = 1
