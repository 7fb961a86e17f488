-- uses: inspected_documents
SELECT place AS line_id, body IS NOT NULL AS is_document, user_id, field_count
FROM inspected_documents
WHERE origin = 'export'
