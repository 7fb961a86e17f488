-- uses: live_transactions, daily_rates
WITH changes AS (
    SELECT product_type, currency, txn_timestamp::DATE AS txn_day, sum(if(direction = 'buy', t.amount, -t.amount)) AS net
    FROM live_transactions AS t LEFT JOIN savings_plan USING (plan_id)
    WHERE direction IN ('buy', 'sell') AND t.amount IS NOT NULL AND currency IS NOT NULL
        AND txn_timestamp::DATE <= DATE '2025-06-30'
    GROUP BY ALL
),
days AS (
    SELECT product_type, currency,
        unnest(generate_series(min(txn_day), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS holding_day
    FROM changes GROUP BY product_type, currency
),
balances AS (
    SELECT days.*, sum(net) OVER (PARTITION BY days.product_type, days.currency ORDER BY holding_day) AS balance
    FROM days LEFT JOIN changes
        ON days.product_type IS NOT DISTINCT FROM changes.product_type
        AND days.currency = changes.currency AND holding_day = txn_day
)
SELECT
    b.*,
    close_rate,
    balance::DOUBLE * close_rate::DOUBLE AS value_qrn,
    coalesce((lag(balance) OVER held)::DOUBLE * (close_rate - lag(close_rate) OVER held)::DOUBLE, 0) AS rate_gain_qrn
FROM balances AS b
ASOF LEFT JOIN daily_rates AS r ON r.currency = b.currency AND holding_day >= txn_day
WINDOW held AS (PARTITION BY product_type, b.currency ORDER BY holding_day)
