-- One user per business id.
-- uses: dim_users
SELECT uid, user_id, occupation, state
FROM dim_users
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY last_updated_at DESC NULLS LAST, user_id DESC) = 1
