WITH marked AS (
    SELECT id, owner, project_name, fetched_at, row_number() OVER seen AS place,
           [owner, project_name] IS DISTINCT FROM lag([owner, project_name]) OVER seen AS starts
    FROM (${listing_elements})
    WHERE id IS NOT NULL
    WINDOW seen AS (PARTITION BY id ORDER BY fetched_at, response_id, element)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY place)::INT AS version FROM marked
)
SELECT id, version, owner, project_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY id, version, owner, project_name
