WITH answered AS (
    SELECT DISTINCT owner FROM repo_responses WHERE status = 200
), spelt AS (
    SELECT owner, owner IN (FROM answered) AS has_answered,
           translate(trim(owner, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS plain
    FROM (FROM answered UNION SELECT owner FROM repo_owners)
), reviewed AS (
    SELECT *, (SELECT count(*) FROM repo_owners WHERE owner = own.owner) AS times_listed,
           (SELECT min(owner) FROM spelt
            WHERE plain = own.plain AND has_answered AND NOT own.has_answered) AS suggestion
    FROM spelt AS own
)
SELECT owner, times_listed,
       CASE WHEN times_listed = 0 THEN 'unlisted'
            WHEN has_answered THEN if(times_listed = 1, 'ok', 'repeated')
            WHEN suggestion IS NOT NULL THEN 'misspelt'
            WHEN owner IN (SELECT owner FROM repo_responses WHERE status = 404) THEN 'not_found'
            ELSE 'unanswered' END AS verdict,
       suggestion
FROM reviewed
