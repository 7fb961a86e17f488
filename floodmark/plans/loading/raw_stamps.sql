-- The key and stamp of every raw payload.
-- uses: raw_users, raw_transactions, raw_plans
SELECT 'users' AS dataset, user_id AS record_id, last_updated_at AS stamp FROM raw_users
UNION ALL SELECT 'savings_transaction', txn_id, updated_at FROM raw_transactions
UNION ALL SELECT 'savings_plan', plan_id, updated_at FROM raw_plans
