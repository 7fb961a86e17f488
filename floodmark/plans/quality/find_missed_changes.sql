-- uses: paired_transactions
SELECT
    txn_id,
    CASE
        WHEN NOT in_source THEN 'removed_at_source'
        WHEN coalesce(epoch_us(source_updated_at), 0) <= 0 THEN 'unusable_stamp'
        WHEN NOT in_raw THEN 'late_insert'
        WHEN source_updated_at IS DISTINCT FROM raw_updated_at THEN 'late_update'
        ELSE 'unstamped_edit'
    END AS cause,
    source_updated_at,
    raw_updated_at
FROM paired_transactions
WHERE differs AND (source_updated_at > watermark) IS NOT TRUE
