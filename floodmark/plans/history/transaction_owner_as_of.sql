-- uses: plan_states
WITH writes AS (
    SELECT DISTINCT change_id, txn_id, plan_id, committed_at
    FROM transaction_changes
    WHERE txn_id IS NOT NULL
),
settled AS (
    SELECT plan_id, coalesce(committed_at, '0001-01-01') AS since, customer_uid, status
    FROM plan_states
    QUALIFY state_no = max(state_no) OVER (PARTITION BY plan_id, committed_at)
),
owners AS (SELECT plan_id, arg_max_null(customer_uid, since) AS owner_now FROM settled GROUP BY plan_id)
SELECT
    writes.*,
    settled.plan_id IS NOT NULL AS plan_known,
    settled.customer_uid AS owner_then,
    settled.status AS status_then,
    owner_now
FROM writes
ASOF LEFT JOIN settled ON settled.plan_id = writes.plan_id AND writes.committed_at >= settled.since
LEFT JOIN owners ON owners.plan_id = writes.plan_id
