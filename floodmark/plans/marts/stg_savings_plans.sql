SELECT
    data ->> '$.plan_id' AS plan_id,
    data ->> '$.product_type' AS product_type,
    data ->> '$.customer_uid' AS customer_uid,
    nullif(regexp_extract(data, '"amount"\s*:\s*"?([-+.0-9eE]+)', 1), '')::DECIMAL(18, 2) AS amount,
    data ->> '$.frequency' AS frequency,
    (data ->> '$.start_date')::DATE AS start_date,
    (data ->> '$.end_date')::DATE AS end_date,
    data ->> '$.status' AS status,
    regexp_replace(data ->> '$.created_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS created_at,
    regexp_replace(data ->> '$.updated_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS updated_at,
    regexp_replace(data ->> '$.deleted_at', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS deleted_at
FROM staging_savings_plan
