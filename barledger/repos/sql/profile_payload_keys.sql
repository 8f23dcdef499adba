SELECT member.key AS field,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_type,
       count(*) AS records, count(DISTINCT owner) AS owners,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT * FROM (${listing_elements}) WHERE json_type(item) = 'OBJECT'),
     LATERAL json_each(item) AS member
GROUP BY ALL
