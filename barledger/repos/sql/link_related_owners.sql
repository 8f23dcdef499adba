WITH RECURSIVE holdings AS (
    SELECT * FROM (SELECT owner, id FROM repos UNION SELECT owner, id FROM (${listing_elements}))
    WHERE owner IS NOT NULL AND id IS NOT NULL
), links AS (
    SELECT DISTINCT one.owner, other.owner AS partner
    FROM holdings AS one JOIN holdings AS other USING (id)
), reach(owner, partner) AS (
    SELECT * FROM links
    UNION
    SELECT reach.owner, links.partner FROM reach JOIN links ON links.owner = reach.partner
), members AS (
    SELECT owner, min(partner) AS group_owner FROM reach GROUP BY owner
), totals AS (
    SELECT group_owner, count(DISTINCT owner) AS group_size, count(DISTINCT id) AS group_repos
    FROM members JOIN holdings USING (owner)
    GROUP BY group_owner
)
SELECT owner, group_owner, group_size, group_repos FROM members JOIN totals USING (group_owner)
