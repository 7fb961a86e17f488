-- uses: plan_states
WITH opening AS (
    SELECT *, {
        product_type: product_type, customer_uid: customer_uid, amount: amount,
        frequency: frequency, start_date: start_date, end_date: end_date, status: status,
        created_at: created_at, deleted_at: deleted_at
    } AS tracked
    FROM plan_states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY plan_id ORDER BY state_no)
)
SELECT
    plan_id,
    (row_number() OVER in_turn)::INT AS version_no,
    * EXCLUDE (plan_id, change_id, committed_at, state_no, tracked),
    committed_at AS valid_from,
    lead(committed_at) OVER in_turn AS valid_to,
    lead(state_no) OVER in_turn IS NULL AS is_current
FROM opening
WINDOW in_turn AS (PARTITION BY plan_id ORDER BY state_no)
