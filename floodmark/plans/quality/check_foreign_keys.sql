-- uses: inspected_documents
SELECT
    'savings_transaction' AS table_name,
    txn_id AS record_id,
    plan_id AS missing_value,
    deleted_at IS NULL AS is_live
FROM savings_transaction ANTI JOIN savings_plan USING (plan_id)
WHERE plan_id IS NOT NULL
UNION ALL
SELECT 'savings_plan', plan_id, customer_uid, deleted_at IS NULL
FROM savings_plan ANTI JOIN inspected_documents ON origin = 'export' AND uid = customer_uid
WHERE customer_uid IS NOT NULL
