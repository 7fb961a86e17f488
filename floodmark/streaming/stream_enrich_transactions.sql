-- uses: dim_savings_plans
SELECT DISTINCT
    change_id, txn_id, plan_id, customer_uid AS user_id,
    round(w.amount, 2) AS amount, currency, side, round(rate, 6) AS rate,
    txn_timestamp::TIMESTAMP AS txn_timestamp,
    w.updated_at::TIMESTAMP AS updated_at,
    w.deleted_at::TIMESTAMP AS deleted_at
FROM transaction_changes AS w LEFT JOIN dim_savings_plans USING (plan_id)
WHERE txn_id IS NOT NULL
