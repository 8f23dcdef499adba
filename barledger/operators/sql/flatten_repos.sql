SELECT owner, id, project_name, url, created, updated, fetched_at, response_id,
       element::INT AS element
FROM (${listing_elements})
WHERE id IS NOT NULL
