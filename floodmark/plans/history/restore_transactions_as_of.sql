SELECT * EXCLUDE (change_id, committed_at), change_id AS last_change_id
FROM (
    SELECT * FROM savings_transaction
    UNION ALL BY NAME
    SELECT * FROM transaction_changes
    WHERE txn_id IS NOT NULL AND committed_at <= TIMESTAMPTZ '2025-07-15 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
