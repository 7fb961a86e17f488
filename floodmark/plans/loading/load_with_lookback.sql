-- uses: paired_transactions
SELECT
    txn_id,
    source_updated_at AS updated_at,
    CASE WHEN NOT in_raw THEN 'inserted' WHEN differs THEN 'changed' ELSE 'unchanged' END AS merge_action,
    differs AND source_updated_at <= watermark AS recovered
FROM paired_transactions
WHERE source_updated_at > watermark - INTERVAL 7 DAY
