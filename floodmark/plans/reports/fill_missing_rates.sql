-- uses: quotes
WITH donors AS (
    SELECT * FROM quotes QUALIFY txn_id = max(txn_id) OVER (PARTITION BY currency, txn_timestamp)
),
unrated AS (SELECT * FROM savings_transaction WHERE deleted_at IS NULL AND (rate IS NULL OR rate <= 0))
SELECT
    u.txn_id, u.currency, u.txn_timestamp,
    d.rate AS filled_rate,
    d.txn_id AS donor_txn_id,
    epoch_us(u.txn_timestamp) - epoch_us(d.txn_timestamp) AS age_micros
FROM unrated AS u
ASOF LEFT JOIN donors AS d ON d.currency = u.currency AND u.txn_timestamp >= d.txn_timestamp
