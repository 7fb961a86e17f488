SELECT 'staging_savings_transaction' AS raw_table, false AS created, count(*) AS row_count
FROM staging_savings_transaction
UNION ALL SELECT 'staging_users', true, 0
UNION ALL SELECT 'staging_savings_plan', true, 0
