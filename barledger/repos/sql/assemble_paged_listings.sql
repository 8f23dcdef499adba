SELECT owner, id, crawl_id, page, project_name
FROM (${listing_elements}) JOIN (${chosen_pages}) USING (owner, response_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner, id ORDER BY page, element) = 1
