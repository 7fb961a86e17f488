SELECT DISTINCT change_id, committed_at, committed_at::DATE AS commit_day, * EXCLUDE (change_id, committed_at)
FROM plan_changes
