-- uses: backfilled_documents
SELECT place AS line_id, user_id, stamp_state, last_updated_at
FROM backfilled_documents
WHERE origin = 'export'
