-- uses: inspected_documents
SELECT user_id, stamp_text, field_count, place AS line_id
FROM inspected_documents
WHERE origin = 'export' AND user_id IS NOT NULL AND stamp_state <> 'unreadable'
