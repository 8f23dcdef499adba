-- Each step of the walk is a page, with the run that reached it. From run 1 it has six tries.
WITH RECURSIVE answers AS (
    SELECT *, row_number() OVER (
               PARTITION BY owner, crawl_id, page ORDER BY fetched_at, response_id
           ) AS attempt,
           CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_array_length(TRY_CAST(body AS JSON))::BIGINT END AS elements
    FROM (SELECT DISTINCT * FROM repo_responses WHERE owner IN (SELECT owner FROM repo_owners))
), decisive AS (
    SELECT owner, crawl_id, page, min(attempt) AS needed
    FROM answers
    WHERE elements IS NOT NULL OR status = 404
    GROUP BY ALL
), walk AS (
    SELECT DISTINCT owner, crawl_id, 1 AS page, 1 AS run FROM answers
    UNION ALL
    SELECT owner, crawl_id, page + 1, if(needed > 3, 2, run)
    FROM walk JOIN decisive USING (owner, crawl_id, page) JOIN answers USING (owner, crawl_id, page)
    WHERE attempt = needed AND needed <= 9 - 3 * run AND elements IS NOT NULL AND has_next
), ends AS (
    SELECT *, least(needed, 9 - 3 * run) AS attempt
    FROM walk LEFT JOIN decisive USING (owner, crawl_id, page)
)
SELECT owner, crawl_id,
       last(CASE WHEN status = 404 THEN 'not_found'
                 WHEN elements IS NULL THEN 'failed'
                 WHEN run = 1 AND attempt <= 3 THEN 'complete'
                 ELSE 'recovered' END ORDER BY page) AS outcome,
       sum(attempt)::BIGINT AS tries, count(elements) AS pages,
       coalesce(sum(elements), 0)::BIGINT AS elements, last(status ORDER BY page) AS last_status
FROM ends LEFT JOIN answers USING (owner, crawl_id, page, attempt)
GROUP BY owner, crawl_id
