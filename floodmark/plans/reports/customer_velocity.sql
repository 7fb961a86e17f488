SELECT
    txn_id, customer_uid, currency, txn_timestamp,
    count(*) OVER last_day AS count_24h,
    coalesce(sum(abs(t.amount)) OVER last_day, 0) AS amount_24h
FROM savings_transaction AS t JOIN savings_plan USING (plan_id)
WHERE t.deleted_at IS NULL AND txn_timestamp IS NOT NULL AND customer_uid IS NOT NULL
WINDOW last_day AS (
    PARTITION BY customer_uid, currency
    ORDER BY epoch_us(txn_timestamp) RANGE BETWEEN 86_399_999_999 PRECEDING AND CURRENT ROW
)
