-- uses: raw_plans, raw_transactions
SELECT
    dataset, record_id, updated_at,
    coalesce(gone.deleted_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS deleted_at,
    gone.deleted_at IS NULL AS newly_marked
FROM (
    SELECT 'savings_plan' AS dataset, plan_id AS record_id, updated_at, deleted_at
    FROM raw_plans ANTI JOIN savings_plan USING (plan_id)
    UNION ALL
    SELECT 'savings_transaction', txn_id, updated_at, deleted_at
    FROM raw_transactions ANTI JOIN savings_transaction USING (txn_id)
) AS gone
