-- uses: final_transactions
SELECT
    plan_id, currency,
    count(*) AS movement_count,
    sum(if(lower(trim(side, ' ')) = 'buy', amount, -amount)) AS balance
FROM final_transactions
WHERE deleted_at IS NULL AND plan_id IS NOT NULL AND amount IS NOT NULL
    AND lower(trim(side, ' ')) IN ('buy', 'sell')
GROUP BY ALL
