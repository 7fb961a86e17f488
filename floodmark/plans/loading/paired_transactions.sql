-- Source and raw transactions side by side.
-- uses: raw_transactions, high_watermark
SELECT
    txn_id,
    s.txn_id IS NOT NULL AS in_source,
    r.txn_id IS NOT NULL AS in_raw,
    s.updated_at AS source_updated_at,
    r.updated_at AS raw_updated_at,
    (s.txn_id, s.plan_id, s.amount, s.currency, s.side, s.rate, s.txn_timestamp, s.updated_at, s.deleted_at)
    IS DISTINCT FROM
    (r.txn_id, r.plan_id, r.amount, r.currency, r.side, r.rate, r.txn_timestamp, r.updated_at, r.deleted_at)
    AS differs,
    (SELECT watermark FROM high_watermark WHERE dataset = 'savings_transaction') AS watermark
FROM savings_transaction AS s FULL JOIN raw_transactions AS r USING (txn_id)
