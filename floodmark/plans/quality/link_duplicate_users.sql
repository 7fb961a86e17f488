-- Ids spread along links from every user who has no smaller neighbour; the least to arrive wins.
WITH RECURSIVE identifiers AS (
    SELECT data ->> '$._id' AS user_id, unnest([1, 2, 3]) AS field, trim(unnest([
        data ->> '$.Uid',
        translate(data ->> '$.contact.email', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        data ->> '$.contact.phone'
    ]), ' ') AS identifier
    FROM staging_users
),
spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY field, identifier) AS hub
    FROM identifiers
    WHERE identifier <> ''
),
links AS (SELECT user_id AS one, hub AS other FROM spokes UNION SELECT hub, user_id FROM spokes),
reached AS (
    SELECT user_id, user_id AS origin FROM identifiers
    WHERE user_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = user_id AND other > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
