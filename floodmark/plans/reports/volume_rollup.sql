-- uses: transactions_with_users
SELECT
    ['currency_product_state', 'currency_product', 'currency_state', 'currency']
    [grouping(product_type, state) + 1] AS grouped_by,
    currency, product_type, state,
    count(*) AS txn_count,
    count(DISTINCT uid) AS customer_count,
    coalesce(sum(amount) FILTER (lower(trim(side, ' ')) = 'buy'), 0) AS bought,
    coalesce(sum(amount) FILTER (lower(trim(side, ' ')) = 'sell'), 0) AS sold
FROM transactions_with_users
WHERE txn_id IN (SELECT txn_id FROM fct_transactions WHERE deleted_at IS NULL)
GROUP BY currency, CUBE (product_type, state)
