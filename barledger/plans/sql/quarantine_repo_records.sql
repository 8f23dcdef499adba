SELECT response_id, element::INT AS element, owner, fault[1] AS field, fault[2] AS reason
FROM (${checked_elements})
WHERE fault IS NOT NULL
UNION
SELECT response_id, 0, owner, NULL, if(status = 200, 'bad_body', 'bad_status')
FROM repo_responses
WHERE response_id NOT IN (SELECT response_id FROM (${listings}))
