-- uses: find_missed_changes
SELECT savings_transaction.*, cause FROM savings_transaction JOIN find_missed_changes USING (txn_id)
