-- The raw plan table in the types of its source.
-- The amount is cut out of the text, because the JSON functions would pass it through a double.
SELECT
    data ->> '$.plan_id' AS plan_id,
    data ->> '$.product_type' AS product_type,
    data ->> '$.customer_uid' AS customer_uid,
    nullif(regexp_extract(data, '"amount"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 4) AS amount,
    data ->> '$.frequency' AS frequency,
    (data ->> '$.start_date')::DATE AS start_date,
    (data ->> '$.end_date')::DATE AS end_date,
    data ->> '$.status' AS status,
    (data ->> '$.created_at')::TIMESTAMPTZ AS created_at,
    (data ->> '$.updated_at')::TIMESTAMPTZ AS updated_at,
    (data ->> '$.deleted_at')::TIMESTAMPTZ AS deleted_at,
    len(json_keys(data))::INT AS field_count
FROM staging_savings_plan
