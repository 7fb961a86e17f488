-- uses: high_watermark, pending_users, filter_rows_since, stage_batch
WITH batch AS (
    SELECT 'users' AS dataset, user_id AS record_id, last_updated_at AS stamp FROM pending_users
    UNION ALL SELECT 'savings_transaction', txn_id, updated_at FROM filter_rows_since
    UNION ALL SELECT 'savings_plan', plan_id, updated_at FROM stage_batch
),
records AS (
    SELECT
        dataset,
        batch.record_id IS NOT NULL AS is_loaded,
        raw_stamps.record_id IS NOT NULL AS was_stored,
        coalesce(batch.stamp, raw_stamps.stamp) AS stamp
    FROM batch FULL JOIN raw_stamps USING (dataset, record_id)
)
SELECT
    dataset,
    list_position(['users', 'savings_transaction', 'savings_plan'], dataset) AS load_order,
    watermark AS watermark_before,
    count(*) FILTER (is_loaded) AS merged,
    count(*) FILTER (is_loaded AND NOT was_stored) AS inserted,
    count(*) FILTER (is_loaded AND was_stored) AS updated,
    count(is_loaded) AS rows_after,
    coalesce(max(stamp), watermark) AS watermark_after
FROM high_watermark LEFT JOIN records USING (dataset)
GROUP BY dataset, watermark
