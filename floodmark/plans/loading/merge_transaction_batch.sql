-- uses: raw_transactions
WITH winners AS (
    SELECT * EXCLUDE (change_id, committed_at)
    FROM transaction_changes
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT *, if(txn_id IN (SELECT txn_id FROM raw_transactions), 'replaced', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT * EXCLUDE (field_count), 'kept' FROM raw_transactions ANTI JOIN winners USING (txn_id)
