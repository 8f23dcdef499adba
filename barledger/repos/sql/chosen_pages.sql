-- The pages of each account's newest complete crawl.
WITH RECURSIVE answers AS (
    SELECT * EXCLUDE (body) FROM (${listings})
    QUALIFY row_number() OVER (
        PARTITION BY owner, crawl_id, page ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), walked AS (
    SELECT *, fetched_at AS started_at FROM answers WHERE page = 1
    UNION ALL
    SELECT answers.*, started_at
    FROM walked JOIN answers
      ON answers.owner = walked.owner AND answers.crawl_id = walked.crawl_id
     AND answers.page = walked.page + 1
    WHERE walked.has_next
), chosen AS (
    SELECT owner, crawl_id FROM walked
    WHERE has_next IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY started_at DESC, crawl_id DESC) = 1
)
SELECT owner, response_id FROM walked JOIN chosen USING (owner, crawl_id)
