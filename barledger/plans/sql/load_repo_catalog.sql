SELECT * FROM repos
UNION ALL
SELECT owner, id, project_name, url, created, updated
FROM (${checked_elements})
WHERE fault IS NULL AND owner IN (SELECT owner FROM repo_owners)
