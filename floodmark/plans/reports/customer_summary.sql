-- uses: dim_users, fct_transactions
SELECT u.user_id, u.uid, u.state, owned.*, moved.*
FROM dim_users AS u,
LATERAL (
    SELECT count(*) AS plan_count, count(*) FILTER (lower(trim(status, ' ')) = 'active') AS active_plan_count
    FROM dim_savings_plans
    WHERE deleted_at IS NULL AND customer_uid = u.uid
) AS owned,
LATERAL (
    SELECT
        count(*) AS txn_count,
        count(DISTINCT currency) AS currency_count,
        min(txn_timestamp) AS first_txn_at,
        max(txn_timestamp) AS last_txn_at
    FROM fct_transactions AS f
    WHERE deleted_at IS NULL AND f.user_id = u.uid
) AS moved
