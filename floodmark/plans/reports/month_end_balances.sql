-- uses: movements
WITH active AS (
    SELECT
        plan_id, currency, date_trunc('month', txn_timestamp)::DATE AS month_start,
        count(*) AS n, sum(signed_amount) AS net
    FROM movements
    WHERE txn_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
),
calendar AS (
    SELECT
        plan_id, currency,
        unnest(generate_series(min(month_start), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE, 0, 0
    FROM active
    GROUP BY plan_id, currency
)
SELECT
    plan_id, currency, month_start,
    max(n) AS movement_count,
    sum(net) AS net_amount,
    sum(sum(net)) OVER (PARTITION BY plan_id, currency ORDER BY month_start) AS closing_balance
FROM (SELECT * FROM active UNION ALL SELECT * FROM calendar)
GROUP BY plan_id, currency, month_start
