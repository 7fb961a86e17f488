WITH delays AS (
    SELECT 'plan_changes' AS feed, change_id, epoch_us(committed_at) - epoch_us(updated_at) AS delay
    FROM plan_changes
    UNION
    SELECT 'transaction_changes', change_id, epoch_us(committed_at) - epoch_us(updated_at)
    FROM transaction_changes
)
SELECT
    feed,
    CASE
        WHEN delay IS NULL THEN 'no_stamp'
        WHEN delay < 0 THEN 'ahead'
        WHEN delay <= 60_000_000 THEN 'within_minute'
        WHEN delay <= 3_600_000_000 THEN 'within_hour'
        WHEN delay <= 86_400_000_000 THEN 'within_day'
        WHEN delay <= 604_800_000_000 THEN 'within_week'
        ELSE 'later'
    END AS delay_class,
    count(*) AS write_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS write_share,
    max(delay) AS max_delay_micros
FROM delays
GROUP BY feed, delay_class
