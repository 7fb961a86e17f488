SELECT data ->> '$.txn_id' AS record_key, (data ->> '$.updated_at')::TIMESTAMPTZ AS stamp, data
FROM staging_savings_transaction
