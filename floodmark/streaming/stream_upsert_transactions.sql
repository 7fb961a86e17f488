-- uses: raw_transactions
SELECT * EXCLUDE (field_count, change_id, committed_at)
FROM (
    SELECT * FROM raw_transactions
    UNION ALL BY NAME
    SELECT * FROM transaction_changes WHERE txn_id IS NOT NULL AND updated_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST
) = 1
