-- uses: movements
SELECT
    plan_id, currency, customer_uid, product_type,
    count(txn_id) AS movement_count,
    coalesce(sum(m.amount) FILTER (direction = 'buy'), 0) AS bought,
    coalesce(sum(m.amount) FILTER (direction = 'sell'), 0) AS sold,
    coalesce(sum(signed_amount), 0) AS balance,
    max(txn_timestamp) AS last_txn_at
FROM savings_plan AS p LEFT JOIN movements AS m USING (plan_id)
WHERE p.deleted_at IS NULL
GROUP BY ALL
