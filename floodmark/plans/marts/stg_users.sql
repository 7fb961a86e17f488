SELECT
    data ->> '$._id' AS user_id,
    data ->> '$.Uid' AS uid,
    data ->> '$.firstName' AS first_name,
    data ->> '$.lastName' AS last_name,
    data ->> '$.occupation' AS occupation,
    data ->> '$.state' AS state,
    regexp_replace(data ->> '$.last_updated_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS last_updated_at
FROM staging_users
