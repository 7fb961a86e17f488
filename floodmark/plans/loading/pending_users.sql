-- The documents that the next load takes, one per id.
-- uses: backfilled_documents, high_watermark
SELECT * EXCLUDE (origin, place, stamp_state)
FROM backfilled_documents
WHERE origin = 'export'
    AND last_updated_at > (SELECT watermark FROM high_watermark WHERE dataset = 'users')
    AND NOT (stamp_state = 'absent' AND user_id IN (SELECT user_id FROM raw_users))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated_at DESC, place DESC) = 1
