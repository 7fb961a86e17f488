-- Each plan's exported row and its distinct writes, numbered in commit order.
SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY committed_at NULLS FIRST, change_id) AS state_no
FROM (SELECT * FROM plan_changes WHERE plan_id IS NOT NULL UNION BY NAME SELECT * FROM savings_plan)
