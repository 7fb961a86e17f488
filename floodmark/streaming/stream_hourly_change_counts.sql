SELECT
    date_trunc('hour', updated_at) AS hour_start,
    count(*) AS write_count,
    count(deleted_at) AS deleted_count,
    count(*) FILTER (txn_id IS NULL) AS keyless_count,
    count(*) FILTER (committed_at > updated_at + INTERVAL 1 HOUR) AS late_count,
    max(committed_at) AS last_committed_at
FROM (SELECT DISTINCT * FROM transaction_changes WHERE updated_at IS NOT NULL)
GROUP BY ALL
