-- uses: dim_users, dim_savings_plans, fct_transactions
WITH marts AS (
    SELECT
        'stg_users' AS view_name,
        'dim_users' AS table_name,
        'user_id,uid,first_name,last_name,occupation,state,last_updated_at' AS column_names,
        count(*) AS row_count,
        0 AS deleted_count,
        max(last_updated_at) AS newest_update
    FROM dim_users
    UNION ALL
    SELECT
        'stg_savings_plans', 'dim_savings_plans',
        'plan_id,product_type,customer_uid,amount,frequency,start_date,end_date,status,'
        || 'created_at,updated_at,deleted_at',
        count(*), count(deleted_at), max(updated_at)
    FROM dim_savings_plans
    UNION ALL
    SELECT
        'stg_savings_transactions', 'fct_transactions',
        'txn_id,plan_id,user_id,amount,currency,side,rate,txn_timestamp,updated_at,deleted_at',
        count(*), count(deleted_at), max(updated_at)
    FROM fct_transactions
)
SELECT table_name AS model, 'table' AS "materialized", * EXCLUDE (view_name, table_name) FROM marts
UNION ALL
SELECT view_name, 'view', replace(column_names, ',user_id', ''), row_count, deleted_count, newest_update
FROM marts
