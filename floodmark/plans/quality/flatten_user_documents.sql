WITH RECURSIVE nodes AS (
    SELECT data ->> '$._id' AS user_id, '' AS leaf_path, data::JSON AS node FROM staging_users
    UNION ALL
    SELECT user_id, leaf_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
leaves AS (
    SELECT *, json_type(node) AS kind FROM nodes
    WHERE kind NOT IN ('OBJECT', 'ARRAY') OR node::VARCHAR IN ('{}', '[]')
)
SELECT
    user_id,
    leaf_path,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    CASE
        WHEN kind = 'DOUBLE' THEN regexp_replace((node ->> '$')::DECIMAL(38, 15)::VARCHAR, '\.?0*$', '')
        WHEN kind NOT IN ('OBJECT', 'ARRAY') THEN node ->> '$'
    END AS leaf_value
FROM leaves
