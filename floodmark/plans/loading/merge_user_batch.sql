-- uses: raw_users, inspected_documents
WITH winners AS (
    SELECT user_id, uid, first_name, last_name, occupation, state, stamp AS last_updated_at, field_count
    FROM inspected_documents
    WHERE origin = 'feed' AND user_id IS NOT NULL AND stamp_state <> 'unreadable'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY stamp DESC NULLS LAST, place DESC) = 1
)
SELECT *, if(user_id IN (SELECT user_id FROM raw_users), 'replaced', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT *, 'kept' FROM raw_users ANTI JOIN winners USING (user_id)
