-- Each transaction's last write, or else its exported row.
SELECT * FROM (SELECT * FROM savings_transaction UNION ALL BY NAME SELECT * FROM transaction_changes)
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
