-- uses: live_transactions
SELECT
    txn_timestamp::DATE AS txn_day,
    currency,
    count(*) AS txn_count,
    count(DISTINCT plan_id) AS plan_count,
    coalesce(sum(amount) FILTER (direction = 'buy'), 0) AS bought,
    coalesce(sum(amount) FILTER (direction = 'sell'), 0) AS sold,
    bought - sold AS net_amount,
    count(*) FILTER (direction IS NULL OR direction NOT IN ('buy', 'sell')) AS other_side_count
FROM live_transactions
GROUP BY txn_day, currency
