-- uses: fct_transactions, customers
WITH savings AS (
    SELECT state, currency, uid, sum(if(lower(trim(side, ' ')) = 'buy', amount, -amount)) AS net_amount
    FROM fct_transactions AS f JOIN customers ON uid = f.user_id
    WHERE deleted_at IS NULL AND amount IS NOT NULL AND currency IS NOT NULL AND state IS NOT NULL
        AND lower(trim(side, ' ')) IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT
    state, currency,
    (row_number() OVER (PARTITION BY state, currency ORDER BY net_amount DESC, uid))::INT AS place,
    uid, net_amount
FROM savings
QUALIFY place <= 10
