-- Every line of the user export and of the user feed, with its id, stamp and modelled fields.
WITH lines AS (
    SELECT 'export' AS origin, line_id AS place, NULL::TIMESTAMPTZ AS committed_at, doc
    FROM user_documents
    UNION ALL
    SELECT 'feed', change_id, committed_at, doc FROM user_changes
),
parsed AS (SELECT *, CASE WHEN json_valid(doc) THEN doc END AS valid FROM lines),
objects AS (
    SELECT *, CASE
        WHEN json_type(valid) = 'OBJECT' AND len(json_keys(valid)) = list_unique(json_keys(valid))
        THEN valid
    END AS body
    FROM parsed
),
texts AS (
    SELECT *, coalesce(body ->> '$.last_updated_at."$date"', body ->> '$.last_updated_at') AS stamp_text
    FROM objects
)
SELECT
    origin, place, committed_at, doc, body, stamp_text,
    CASE
        WHEN json_type(body, '$._id."$oid"') = 'VARCHAR' THEN body ->> '$._id."$oid"'
        WHEN json_type(body, '$._id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$._id'
    END AS user_id,
    body ->> '$.Uid' AS uid,
    body ->> '$.firstName' AS first_name,
    body ->> '$.lastName' AS last_name,
    body ->> '$.occupation' AS occupation,
    body ->> '$.state' AS state,
    CASE
        WHEN regexp_full_match(stamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(stamp_text AS TIMESTAMPTZ)
    END AS stamp,
    CASE
        WHEN stamp IS NOT NULL THEN 'present'
        WHEN json_type(body, '$.last_updated_at') IS NULL THEN 'absent'
        WHEN json_type(body, '$.last_updated_at') = 'NULL' THEN 'explicit_null'
        ELSE 'unreadable'
    END AS stamp_state,
    len(json_keys(body))::INT AS field_count
FROM texts
