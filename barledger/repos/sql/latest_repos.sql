SELECT * FROM repos
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated DESC NULLS LAST, owner DESC NULLS LAST, project_name DESC NULLS LAST,
             url DESC NULLS LAST, created DESC NULLS LAST
) = 1
