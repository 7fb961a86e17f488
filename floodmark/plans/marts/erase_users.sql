-- uses: dim_users, dim_savings_plans, fct_transactions, inspected_documents
WITH staying AS (
    SELECT * FROM dim_users
    WHERE user_id IN (SELECT user_id FROM inspected_documents WHERE origin = 'export')
),
erased AS (SELECT uid FROM dim_users ANTI JOIN staying USING (uid)),
owned AS (
    SELECT model, record_id, owner, EXISTS (FROM erased WHERE uid = owner) AS unlinked
    FROM (
        SELECT 'dim_savings_plans' AS model, plan_id AS record_id, customer_uid AS owner FROM dim_savings_plans
        UNION ALL SELECT 'fct_transactions', txn_id, user_id FROM fct_transactions
    )
)
SELECT model, record_id, if(unlinked, NULL, owner) AS uid, unlinked FROM owned
UNION ALL SELECT 'dim_users', user_id, uid, false FROM staying
