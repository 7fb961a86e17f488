-- The raw transaction table in the types of its source.
-- Numbers are cut out of the text, because the JSON functions would pass them through a double.
SELECT
    data ->> '$.txn_id' AS txn_id,
    data ->> '$.plan_id' AS plan_id,
    nullif(regexp_extract(data, '"amount"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 4) AS amount,
    data ->> '$.currency' AS currency,
    data ->> '$.side' AS side,
    nullif(regexp_extract(data, '"rate"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 8) AS rate,
    (data ->> '$.txn_timestamp')::TIMESTAMPTZ AS txn_timestamp,
    (data ->> '$.updated_at')::TIMESTAMPTZ AS updated_at,
    (data ->> '$.deleted_at')::TIMESTAMPTZ AS deleted_at,
    len(json_keys(data))::INT AS field_count
FROM staging_savings_transaction
