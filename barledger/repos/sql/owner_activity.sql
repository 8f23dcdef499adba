SELECT owner, count(*) AS repo_count,
       count(*) FILTER (updated >= '2022-07-28') AS active_count,
       count(*) FILTER (updated = created) AS untouched_count,
       min(created) AS first_created, max(updated) AS last_updated,
       last(id ORDER BY updated NULLS FIRST, id) AS latest_id,
       last(project_name ORDER BY updated NULLS FIRST, id) AS latest_name
FROM (${latest_repos})
GROUP BY owner
