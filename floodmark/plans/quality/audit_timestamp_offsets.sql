-- uses: raw_transactions, stg_savings_transactions
SELECT
    ((epoch_us(wall.txn_timestamp) - epoch_us(utc.txn_timestamp)) // 60_000_000)::INT AS offset_minutes,
    count(*) AS row_count,
    count(*) FILTER (wall.txn_timestamp::DATE <> utc.txn_timestamp::DATE) AS other_day_count,
    count(*) FILTER (month(wall.txn_timestamp) <> month(utc.txn_timestamp)) AS other_month_count,
    max(wall.txn_timestamp) AS newest_wall_clock,
    max(utc.txn_timestamp) AS newest_instant
FROM stg_savings_transactions AS wall JOIN raw_transactions AS utc USING (txn_id)
WHERE utc.txn_timestamp IS NOT NULL
GROUP BY offset_minutes
