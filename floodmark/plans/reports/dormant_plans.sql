WITH active AS (
    SELECT *, (
        SELECT max(txn_timestamp) FROM savings_transaction AS t
        WHERE t.plan_id = p.plan_id AND t.deleted_at IS NULL
            AND txn_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ) AS last_txn_at
    FROM savings_plan AS p
    WHERE deleted_at IS NULL AND lower(trim(status, ' ')) = 'active'
)
SELECT
    plan_id, customer_uid, product_type, last_txn_at,
    (DATE '2025-07-01' - coalesce(last_txn_at::DATE, start_date))::INT AS idle_days
FROM active
WHERE idle_days >= 90
