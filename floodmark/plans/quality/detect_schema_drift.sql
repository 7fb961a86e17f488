-- uses: inspected_documents, validated_lines
WITH records AS (
    SELECT 'users' AS dataset, false AS is_raw, body FROM inspected_documents WHERE origin = 'export'
    UNION ALL SELECT 'users', true, data FROM staging_users
    UNION ALL SELECT 'savings_transaction', false, record FROM validated_lines
    UNION ALL SELECT 'savings_transaction', true, data FROM staging_savings_transaction
),
fields AS (
    SELECT dataset, is_raw, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM records
),
counted AS (
    SELECT
        dataset,
        field_name,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        count(*) FILTER (NOT is_raw) AS incoming_count,
        count(*) FILTER (is_raw) AS raw_count
    FROM fields
    GROUP BY ALL
)
SELECT *, CASE
    WHEN max(raw_count) OVER (PARTITION BY dataset, field_name) = 0 THEN 'new_field'
    WHEN raw_count = 0 THEN 'new_type'
    WHEN incoming_count = 0 THEN 'raw_only'
    ELSE 'none'
END AS drift
FROM counted
