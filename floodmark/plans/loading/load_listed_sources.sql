-- uses: raw_users, raw_transactions, raw_plans, pending_users, filter_rows_since, stage_batch
WITH stored (load_order, record_id, stamp, field_count) AS (
    SELECT 1, user_id, last_updated_at, field_count FROM raw_users
    UNION ALL SELECT 2, txn_id, updated_at, field_count FROM raw_transactions
    UNION ALL SELECT 3, plan_id, updated_at, field_count FROM raw_plans
),
loaded (load_order, record_id, stamp, field_count) AS (
    SELECT 1, user_id, last_updated_at, field_count FROM pending_users
    UNION ALL SELECT 2, txn_id, updated_at, 9 FROM filter_rows_since
    UNION ALL SELECT 3, plan_id, updated_at, 11 FROM stage_batch
    UNION ALL
    SELECT 4, event_id::VARCHAR, max(ts)::TIMESTAMPTZ, max(len(json_keys(to_json(events))))::INT
    FROM events
    WHERE event_id IS NOT NULL AND ts > TIMESTAMP '1970-01-01'
    GROUP BY event_id
)
SELECT
    ['users', 'savings_transaction', 'savings_plan', 'events'][load_order] AS dataset,
    load_order,
    record_id,
    coalesce(loaded.stamp, stored.stamp) AS stamp,
    coalesce(loaded.field_count, stored.field_count) AS field_count,
    CASE
        WHEN loaded.record_id IS NULL THEN 'kept' WHEN stored.record_id IS NULL THEN 'inserted' ELSE 'replaced'
    END AS merge_action
FROM stored FULL JOIN loaded USING (load_order, record_id)
