-- uses: raw_users, inspected_documents
WITH opening AS (
    SELECT *, [uid, first_name, last_name, occupation, state] AS tracked
    FROM (
        SELECT * FROM raw_users
        UNION BY NAME
        SELECT * FROM inspected_documents WHERE origin = 'feed' AND user_id IS NOT NULL
    )
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY user_id ORDER BY committed_at NULLS FIRST, place)
)
SELECT
    user_id,
    (row_number() OVER in_turn)::INT AS version_no,
    uid, first_name, last_name, occupation, state,
    committed_at AS valid_from,
    lead(committed_at) OVER in_turn AS valid_to,
    lead(user_id) OVER in_turn IS NULL AS is_current
FROM opening
WINDOW in_turn AS (PARTITION BY user_id ORDER BY committed_at NULLS FIRST, place)
