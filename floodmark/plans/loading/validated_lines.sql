-- Every extract line with its typed fields and the first reason, if any, to reject it.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid FROM transaction_lines),
objects AS (
    SELECT
        *,
        CASE
            WHEN json_type(valid) = 'OBJECT' AND len(json_keys(valid)) = list_unique(json_keys(valid))
            THEN valid
        END AS record,
        record ->> ['$.amount', '$.rate'] AS number_texts,
        record ->> ['$.txn_timestamp', '$.updated_at', '$.deleted_at'] AS time_texts
    FROM parsed
),
converted AS (
    SELECT
        *,
        [
            if(regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), t, NULL)
            FOR t IN number_texts
        ] AS numbers,
        [
            if(
                regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
                try_cast(t AS TIMESTAMPTZ), NULL
            )
            FOR t IN time_texts
        ] AS times
    FROM objects
)
SELECT
    line_id, file_name, body, record,
    record ->> '$.txn_id' AS txn_id,
    record ->> '$.plan_id' AS plan_id,
    try_cast(numbers[1] AS DECIMAL(18, 2)) AS amount,
    record ->> '$.currency' AS currency,
    record ->> '$.side' AS side,
    try_cast(numbers[2] AS DECIMAL(18, 6)) AS rate,
    times[1] AS txn_timestamp,
    times[2] AS updated_at,
    times[3] AS deleted_at,
    CASE
        WHEN record IS NULL THEN 'broken'
        WHEN txn_id IS NULL THEN 'no_key'
        WHEN amount IS NULL AND number_texts[1] IS NOT NULL THEN 'bad_amount'
        WHEN rate IS NULL AND number_texts[2] IS NOT NULL THEN 'bad_rate'
        WHEN times[1] IS NULL AND time_texts[1] IS NOT NULL THEN 'bad_txn_timestamp'
        WHEN times[2] IS NULL AND time_texts[2] IS NOT NULL THEN 'bad_updated_at'
        WHEN times[3] IS NULL AND time_texts[3] IS NOT NULL THEN 'bad_deleted_at'
    END AS reason
FROM converted
