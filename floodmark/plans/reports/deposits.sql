-- Dated buys of a positive amount.
-- uses: live_transactions
SELECT * FROM live_transactions WHERE direction = 'buy' AND amount > 0 AND txn_timestamp IS NOT NULL
