SELECT DISTINCT change_id, txn_id, plan_id, committed_at
FROM transaction_changes
ANTI JOIN savings_plan USING (plan_id)
LEFT JOIN (SELECT plan_id, min(committed_at) AS first_commit FROM plan_changes GROUP BY plan_id)
    USING (plan_id)
WHERE plan_id IS NOT NULL AND (first_commit <= committed_at + INTERVAL 1 HOUR) IS NOT TRUE
