-- uses: backfilled_documents
SELECT * FROM (
    SELECT 'users' AS dataset, user_id AS record_id, last_updated_at AS stamp, field_count
    FROM backfilled_documents
    WHERE origin = 'export'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY stamp DESC NULLS LAST, place DESC) = 1
    UNION ALL SELECT 'savings_transaction', txn_id, updated_at, 9 FROM savings_transaction
    UNION ALL SELECT 'savings_plan', plan_id, updated_at, 11 FROM savings_plan
)
WHERE stamp > TIMESTAMPTZ '1970-01-01 00:00:00+00'
