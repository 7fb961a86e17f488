-- uses: final_transactions, plan_states
SELECT
    txn_id, plan_id, user_id, round(amount, 2) AS amount, currency, side, round(rate, 6) AS rate,
    txn_timestamp::TIMESTAMP AS txn_timestamp,
    updated_at::TIMESTAMP AS updated_at,
    deleted_at::TIMESTAMP AS deleted_at
FROM final_transactions
LEFT JOIN (
    SELECT plan_id, arg_max_null(customer_uid, state_no) AS user_id FROM plan_states GROUP BY plan_id
) USING (plan_id)
