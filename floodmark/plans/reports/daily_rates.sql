-- uses: quotes
SELECT
    currency,
    txn_timestamp::DATE AS txn_day,
    count(*) AS quote_count,
    first(rate ORDER BY txn_timestamp, txn_id) AS open_rate,
    max(rate) AS high_rate,
    min(rate) AS low_rate,
    last(rate ORDER BY txn_timestamp, txn_id) AS close_rate,
    sum(abs(amount)::DOUBLE * rate::DOUBLE) / nullif(sum(abs(amount)), 0)::DOUBLE AS weighted_rate
FROM quotes
GROUP BY ALL
