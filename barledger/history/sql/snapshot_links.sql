-- Each snapshot with the following one and the median ratio of the closes that they share.
WITH closes AS (SELECT * FROM (${stored_closes}) WHERE close > 0),
steps AS (
    SELECT *, lead(process_date) OVER (PARTITION BY ticker ORDER BY process_date) AS following
    FROM (SELECT DISTINCT ticker, process_date FROM closes)
)
SELECT steps.*, coalesce(median((later.close * 100)::BIGINT / (own.close * 100)::BIGINT), 1) AS link
FROM steps
JOIN closes AS own USING (ticker, process_date)
LEFT JOIN closes AS later
  ON later.ticker = own.ticker AND later.date = own.date AND later.process_date = steps.following
GROUP BY ALL
