-- uses: quotes
WITH donors AS (
    SELECT * FROM quotes QUALIFY txn_id = max(txn_id) OVER (PARTITION BY currency, txn_timestamp)
)
SELECT
    t.txn_id, t.plan_id, t.amount, t.currency, t.side, t.txn_timestamp, t.deleted_at,
    CASE
        WHEN t.rate > 0 THEN 'own' WHEN d.rate > 0 THEN 'filled' WHEN t.currency = 'QRN' THEN 'home' ELSE 'none'
    END AS rate_source,
    CASE rate_source WHEN 'own' THEN t.rate WHEN 'filled' THEN d.rate WHEN 'home' THEN 1 END AS applied_rate,
    t.amount::DECIMAL(38, 4) * applied_rate AS amount_qrn
FROM savings_transaction AS t
ASOF LEFT JOIN donors AS d ON d.currency = t.currency AND t.txn_timestamp >= d.txn_timestamp
