-- The documents that have an id. One without a stamp gets its commit time, or else the run time.
-- uses: inspected_documents
SELECT
    origin, place, stamp_state, user_id, uid, first_name, last_name, occupation, state,
    CASE
        WHEN stamp_state = 'absent' THEN coalesce(committed_at, TIMESTAMPTZ '2025-07-01 00:00:00+00')
        ELSE stamp
    END AS last_updated_at,
    field_count + (stamp_state = 'absent')::INT AS field_count
FROM inspected_documents
WHERE user_id IS NOT NULL
