-- uses: stg_users, stg_savings_plans, fct_transactions, pending_users, stage_batch, refresh_warehouse
WITH names (source, view_name, mart_name) AS (
    VALUES
        ('users', 'stg_users', 'dim_users'),
        ('plans', 'stg_savings_plans', 'dim_savings_plans'),
        ('transactions', 'stg_savings_transactions', 'fct_transactions')
),
phases (phase) AS (VALUES ('built'), ('loaded'), ('failed'), ('refreshed')),
sightings AS (
    SELECT phase, view_name AS model, source, phase <> 'built' AS is_loaded FROM names, phases
    UNION ALL SELECT phase, mart_name, source, phase = 'refreshed' FROM names, phases
),
loaded_user_times AS (
    SELECT pending_users.user_id, pending_users.uid, coalesce(
        arg_max_null(regexp_replace(stamp_text, '(Z|[+-]\d\d:\d\d)$', ''), place)::TIMESTAMP,
        any_value(last_updated_at)::TIMESTAMP
    ) AS written_time
    FROM pending_users
    LEFT JOIN inspected_documents AS line
        ON origin = 'export' AND line.user_id = pending_users.user_id AND stamp = last_updated_at
    GROUP BY ALL
),
contents (source, is_loaded, deleted_at, updated_at, amount, owner) AS (
    SELECT 'users', false, NULL::TIMESTAMP, last_updated_at, 0::DECIMAL(18, 2), uid FROM stg_users
    UNION ALL SELECT 'users', true, NULL, last_updated_at, 0, uid FROM stg_users ANTI JOIN pending_users USING (user_id)
    UNION ALL SELECT 'users', true, NULL, written_time, 0, uid FROM loaded_user_times
    UNION ALL SELECT 'plans', false, deleted_at, updated_at, amount, customer_uid FROM stg_savings_plans
    UNION ALL
    SELECT 'plans', true, deleted_at, updated_at, amount, customer_uid
    FROM stg_savings_plans ANTI JOIN stage_batch USING (plan_id)
    UNION ALL
    SELECT 'plans', true, deleted_at::TIMESTAMP, updated_at::TIMESTAMP, round(amount, 2), customer_uid FROM stage_batch
    UNION ALL SELECT 'transactions', false, deleted_at, updated_at, amount, user_id FROM fct_transactions
    UNION ALL SELECT 'transactions', true, deleted_at, updated_at, amount, user_id FROM refresh_warehouse
)
SELECT
    phase,
    model,
    count(contents.source) AS row_count,
    count(deleted_at) AS deleted_count,
    max(updated_at) AS newest_update,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total,
    count(DISTINCT owner) FILTER (model <> 'stg_savings_transactions') AS owner_count
FROM sightings LEFT JOIN contents USING (source, is_loaded)
GROUP BY ALL
