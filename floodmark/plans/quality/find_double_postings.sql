SELECT
    txn_id,
    lag(txn_id) OVER alike AS previous_txn_id,
    plan_id, amount, currency, txn_timestamp,
    epoch_us(txn_timestamp) - epoch_us(lag(txn_timestamp) OVER alike) AS gap_micros
FROM savings_transaction
WHERE deleted_at IS NULL AND plan_id IS NOT NULL AND amount IS NOT NULL AND txn_timestamp IS NOT NULL
WINDOW alike AS (PARTITION BY plan_id, amount, currency, side ORDER BY txn_timestamp, txn_id)
QUALIFY gap_micros <= 60_000_000
