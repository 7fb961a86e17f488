-- The transactions that change a balance.
-- uses: live_transactions
SELECT *, if(direction = 'buy', amount, -amount) AS signed_amount
FROM live_transactions
WHERE plan_id IS NOT NULL AND amount IS NOT NULL AND direction IN ('buy', 'sell')
