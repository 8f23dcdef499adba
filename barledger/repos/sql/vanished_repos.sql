WITH stored AS (${latest_repos}), faulty AS (
    SELECT elements.owner, stored.id
    FROM (${listing_elements}) AS elements
    JOIN (${chosen_pages}) USING (owner, response_id)
    LEFT JOIN stored
      ON stored.owner = elements.owner
     AND (stored.project_name = elements.project_name OR stored.url = elements.url)
    WHERE elements.id IS NULL
)
SELECT id, stored.owner, stored.project_name,
       CASE WHEN count(listed.owner) > 0 THEN 'moved'
            WHEN stored.owner IN (SELECT owner FROM faulty WHERE faulty.id IS NULL) THEN 'uncertain'
            ELSE 'gone' END AS fate,
       min(listed.owner) AS new_owner
FROM stored LEFT JOIN (${assemble_paged_listings}) AS listed USING (id)
WHERE stored.owner IN (SELECT owner FROM (${chosen_pages}))
  AND id NOT IN (SELECT faulty.id FROM faulty WHERE faulty.id IS NOT NULL)
GROUP BY id, stored.owner, stored.project_name
HAVING count(*) FILTER (listed.owner = stored.owner) = 0
