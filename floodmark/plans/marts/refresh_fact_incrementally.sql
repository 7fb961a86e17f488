-- uses: refresh_warehouse, fct_transactions
SELECT fresh.*, CASE
    WHEN stale.txn_id IS NULL THEN 'inserted'
    WHEN fresh.txn_id IN (SELECT txn_id FROM filter_rows_since) THEN 'updated'
    WHEN fresh.user_id IS DISTINCT FROM stale.user_id THEN 'owner_changed'
END AS change_kind
FROM refresh_warehouse AS fresh LEFT JOIN fct_transactions AS stale USING (txn_id)
WHERE change_kind IS NOT NULL
