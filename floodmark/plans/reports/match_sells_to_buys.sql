-- uses: movements
WITH lots AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY plan_id, currency, direction ORDER BY txn_timestamp, txn_id
    ) AS upto
    FROM movements
    WHERE txn_timestamp IS NOT NULL AND amount > 0
)
SELECT
    s.txn_id AS sell_txn_id, b.txn_id AS buy_txn_id, s.plan_id, s.currency,
    (least(s.upto, b.upto) - greatest(s.upto - s.amount, b.upto - b.amount))::DECIMAL(18, 4) AS matched_amount,
    b.rate AS buy_rate, s.rate AS sell_rate,
    epoch_us(s.txn_timestamp) - epoch_us(b.txn_timestamp) AS held_micros
FROM lots AS s
JOIN lots AS b ON b.plan_id = s.plan_id AND b.currency IS NOT DISTINCT FROM s.currency
WHERE s.direction = 'sell' AND b.direction = 'buy'
    AND b.upto > s.upto - s.amount AND s.upto > b.upto - b.amount
