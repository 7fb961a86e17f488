-- uses: stg_savings_transactions, filter_rows_since, load_savings_plans
WITH refreshed AS (
    SELECT * FROM stg_savings_transactions ANTI JOIN filter_rows_since USING (txn_id)
    UNION ALL
    SELECT
        txn_id, plan_id, round(amount, 2), currency, side, round(rate, 6),
        txn_timestamp::TIMESTAMP, updated_at::TIMESTAMP, deleted_at::TIMESTAMP
    FROM filter_rows_since
)
SELECT txn_id, plan_id, customer_uid AS user_id, refreshed.* EXCLUDE (txn_id, plan_id)
FROM refreshed LEFT JOIN load_savings_plans USING (plan_id)
