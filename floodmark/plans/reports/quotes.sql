-- The transactions that say what a currency was worth at some time.
SELECT * FROM savings_transaction
WHERE deleted_at IS NULL AND rate > 0 AND currency IS NOT NULL AND txn_timestamp IS NOT NULL
