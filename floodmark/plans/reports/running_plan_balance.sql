-- uses: movements
SELECT
    txn_id, plan_id, currency, txn_timestamp,
    row_number() OVER account AS entry_no,
    signed_amount,
    sum(signed_amount) OVER account AS balance_after
FROM movements
WHERE txn_timestamp IS NOT NULL
WINDOW account AS (PARTITION BY plan_id, currency ORDER BY txn_timestamp, txn_id)
