WITH RECURSIVE holdings AS (
    SELECT id, address
    FROM (SELECT DISTINCT id, lower(trim(email, ' ')) AS address FROM raw_users WHERE id IS NOT NULL)
    WHERE contains(address, '@')
    QUALIFY count(*) OVER (PARTITION BY address) <= 50
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS target FROM holdings a JOIN holdings b USING (address) WHERE a.id <> b.id
), reached AS (
    SELECT DISTINCT id, id AS origin FROM raw_users WHERE id IS NOT NULL
    UNION
    SELECT target, origin FROM reached JOIN links ON source = id WHERE origin < target
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reached GROUP BY id
