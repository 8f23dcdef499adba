WITH stored AS (${latest_repos}),
incoming AS (
    SELECT owner, id, project_name, url, created, updated
    FROM (${listing_elements})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, element DESC
    ) = 1
), taken AS (
    SELECT new.*, if(old.id IS NULL, 'inserted', 'updated') AS action
    FROM (FROM incoming EXCEPT FROM stored) AS new
    LEFT JOIN stored AS old ON new.id = old.id
    WHERE old.updated IS NULL OR new.updated >= old.updated
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM stored WHERE id NOT IN (SELECT id FROM taken)
