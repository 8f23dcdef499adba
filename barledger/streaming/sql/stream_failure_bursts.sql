WITH paused AS (
    SELECT *, epoch_us(fetched_at)
              - epoch_us(lag(fetched_at) OVER (PARTITION BY owner ORDER BY fetched_at)) AS pause
    FROM (SELECT DISTINCT * FROM repo_responses WHERE status IS DISTINCT FROM 200)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000)
              OVER (PARTITION BY owner ORDER BY fetched_at) AS burst
    FROM paused
)
SELECT owner, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (status IS NULL) AS timeouts
FROM numbered
GROUP BY owner, burst
