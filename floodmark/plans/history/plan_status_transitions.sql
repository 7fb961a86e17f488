-- uses: plan_states
SELECT
    later.committed_at::DATE AS change_day,
    earlier.status AS from_status,
    later.status AS to_status,
    count(*) AS transition_count,
    count(DISTINCT later.plan_id) AS plan_count
FROM plan_states AS earlier
JOIN plan_states AS later ON later.plan_id = earlier.plan_id AND later.state_no = earlier.state_no + 1
WHERE earlier.status IS DISTINCT FROM later.status
GROUP BY ALL
