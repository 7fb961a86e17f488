-- uses: validated_lines
SELECT
    * EXCLUDE (line_id, file_name, body, record, reason),
    file_name,
    count(*) OVER (PARTITION BY txn_id) AS line_count
FROM validated_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
