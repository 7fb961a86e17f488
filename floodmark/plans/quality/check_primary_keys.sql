-- uses: inspected_documents
SELECT
    table_name, key_value,
    if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS row_count
FROM (
    SELECT 'user_documents' AS table_name, user_id AS key_value
    FROM inspected_documents WHERE origin = 'export'
    UNION ALL SELECT 'plan_changes', plan_id FROM plan_changes
    UNION ALL SELECT 'transaction_changes', txn_id FROM transaction_changes
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
