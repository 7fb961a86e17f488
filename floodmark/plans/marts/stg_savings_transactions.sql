SELECT
    data ->> '$.txn_id' AS txn_id,
    data ->> '$.plan_id' AS plan_id,
    nullif(regexp_extract(data, '"amount"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 2) AS amount,
    data ->> '$.currency' AS currency,
    data ->> '$.side' AS side,
    nullif(regexp_extract(data, '"rate"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 6) AS rate,
    regexp_replace(data ->> '$.txn_timestamp', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS txn_timestamp,
    regexp_replace(data ->> '$.updated_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS updated_at,
    regexp_replace(data ->> '$.deleted_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS deleted_at
FROM staging_savings_transaction
