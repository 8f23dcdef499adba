-- The distinct responses that succeeded and hold a JSON array.
SELECT DISTINCT * FROM repo_responses
WHERE status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
