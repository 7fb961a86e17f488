-- uses: fct_transactions
SELECT
    coalesce(strftime(txn_timestamp, '%Y-%m'), 'unknown') AS txn_month,
    count(*) AS row_count,
    count(deleted_at) AS deleted_count,
    count(*) FILTER (user_id IS NULL) AS unowned_count,
    coalesce(sum(amount), 0) AS amount_total,
    min(txn_timestamp) AS first_txn_at,
    max(txn_timestamp) AS last_txn_at
FROM fct_transactions
GROUP BY txn_month
