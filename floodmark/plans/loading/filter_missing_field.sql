-- uses: inspected_documents
SELECT place AS line_id, user_id, doc
FROM inspected_documents
WHERE origin = 'export' AND user_id IS NOT NULL AND stamp_state = 'absent'
