-- uses: fct_transactions, customers
SELECT
    f.txn_id, f.plan_id, f.user_id AS uid, c.user_id, c.occupation, c.state,
    p.product_type, p.status AS plan_status, f.amount, f.currency, f.side, f.txn_timestamp,
    f.deleted_at IS NULL AND p.deleted_at IS NULL AS is_live
FROM fct_transactions AS f
LEFT JOIN dim_savings_plans AS p USING (plan_id)
LEFT JOIN customers AS c ON c.uid = f.user_id
