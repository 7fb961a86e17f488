-- uses: raw_users, backfilled_documents
SELECT * EXCLUDE (origin, place, stamp_state)
FROM (
    SELECT * FROM raw_users
    UNION ALL BY NAME
    SELECT * FROM backfilled_documents WHERE origin = 'feed' AND last_updated_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY last_updated_at DESC NULLS LAST, place DESC NULLS LAST
) = 1
