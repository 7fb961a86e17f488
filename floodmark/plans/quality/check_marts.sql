-- uses: dim_users, fct_transactions
WITH verdicts AS (
    SELECT 'dim_users' AS model, [
        user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1,
        uid IS NULL,
        count(uid) OVER (PARTITION BY uid) > 1
    ] AS failed
    FROM dim_users
    UNION ALL
    SELECT 'dim_savings_plans', [
        plan_id IS NULL OR count(*) OVER (PARTITION BY plan_id) > 1,
        customer_uid IS NULL,
        customer_uid IS NOT NULL AND NOT EXISTS (FROM dim_users WHERE uid = customer_uid)
    ]
    FROM dim_savings_plans
    UNION ALL
    SELECT 'fct_transactions', [
        txn_id IS NULL OR count(*) OVER (PARTITION BY txn_id) > 1,
        plan_id IS NULL,
        plan_id IS NOT NULL AND NOT EXISTS (FROM dim_savings_plans WHERE plan_id = f.plan_id),
        user_id IS NOT NULL AND NOT EXISTS (FROM dim_users WHERE uid = f.user_id)
    ]
    FROM fct_transactions AS f
)
SELECT
    model, test_name,
    count(failed) AS checked,
    count(*) FILTER (failed[place]) AS failures,
    failures = 0 AS passed
FROM (VALUES
    ('dim_users', 1, 'key_invalid'),
    ('dim_users', 2, 'uid_null'),
    ('dim_users', 3, 'uid_repeated'),
    ('dim_savings_plans', 1, 'key_invalid'),
    ('dim_savings_plans', 2, 'owner_null'),
    ('dim_savings_plans', 3, 'owner_unknown'),
    ('fct_transactions', 1, 'key_invalid'),
    ('fct_transactions', 2, 'plan_null'),
    ('fct_transactions', 3, 'plan_unknown'),
    ('fct_transactions', 4, 'user_unknown')
) AS checks (model, place, test_name)
LEFT JOIN verdicts USING (model)
GROUP BY model, test_name
