-- The raw user table in the types of its source.
SELECT
    data ->> '$._id' AS user_id,
    data ->> '$.Uid' AS uid,
    data ->> '$.firstName' AS first_name,
    data ->> '$.lastName' AS last_name,
    data ->> '$.occupation' AS occupation,
    data ->> '$.state' AS state,
    (data ->> '$.last_updated_at')::TIMESTAMPTZ AS last_updated_at,
    len(json_keys(data))::INT AS field_count
FROM staging_users
