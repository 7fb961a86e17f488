SELECT
    txn_id, plan_id, amount,
    date_trunc('month', txn_timestamp)::DATE AS month_start,
    currency,
    count(*) OVER (PARTITION BY month_start, currency) AS stratum_size
FROM savings_transaction
QUALIFY row_number() OVER (PARTITION BY month_start, currency ORDER BY sha256(txn_id))
    <= (stratum_size + 99) // 100
