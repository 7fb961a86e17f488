-- uses: stg_savings_transactions, dim_savings_plans
SELECT
    txn_id,
    plan_id,
    (SELECT customer_uid FROM dim_savings_plans WHERE plan_id = typed.plan_id) AS user_id,
    * EXCLUDE (txn_id, plan_id)
FROM stg_savings_transactions AS typed
