-- uses: raw_transactions
SELECT
    txn_timestamp::DATE AS txn_day,
    currency,
    count(*) FILTER (in_source) AS source_count,
    count(*) FILTER (NOT in_source) AS raw_count,
    coalesce(sum(amount) FILTER (in_source), 0) AS source_amount,
    coalesce(sum(amount) FILTER (NOT in_source), 0) AS raw_amount,
    source_amount - raw_amount AS amount_gap,
    source_count = raw_count AND amount_gap = 0 AS in_balance
FROM (
    SELECT *, true AS in_source FROM savings_transaction
    UNION ALL SELECT * EXCLUDE (field_count), false FROM raw_transactions
)
WHERE deleted_at IS NULL
GROUP BY txn_day, currency
