WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY crawl_id, owner, page ORDER BY fetched_at, response_id
    )::INT AS tries
    FROM (SELECT DISTINCT * FROM repo_responses WHERE owner IN (SELECT owner FROM repo_owners))
)
SELECT crawl_id, owner, page, tries, response_id, status, body, coalesce(status = 200, false) AS ok
FROM attempts
WHERE tries <= 3
QUALIFY row_number() OVER (
    PARTITION BY crawl_id, owner, page ORDER BY ok DESC, if(ok, tries, -tries)
) = 1
