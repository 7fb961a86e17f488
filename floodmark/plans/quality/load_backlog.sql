-- uses: inspected_documents, high_watermark
SELECT
    dataset,
    watermark,
    max(stamp) AS newest_source_stamp,
    greatest(epoch_us(max(stamp)) - epoch_us(watermark), 0) AS lag_micros,
    count(record_id) AS source_count,
    count(*) FILTER (stamp > watermark) AS pending_count,
    count(*) FILTER (stamp = watermark) AS on_watermark_count,
    count(record_id) - count(stamp) AS unstamped_count,
    count(*) FILTER (epoch_us(stamp) <= 0) AS too_old_count
FROM high_watermark LEFT JOIN (
    SELECT 'users' AS dataset, user_id AS record_id, stamp
    FROM inspected_documents WHERE origin = 'export' AND user_id IS NOT NULL
    UNION ALL SELECT 'savings_transaction', txn_id, updated_at FROM savings_transaction
    UNION ALL SELECT 'savings_plan', plan_id, updated_at FROM savings_plan
) USING (dataset)
GROUP BY dataset, watermark
