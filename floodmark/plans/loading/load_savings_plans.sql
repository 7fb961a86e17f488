-- uses: raw_plans, stage_batch
SELECT * FROM raw_plans ANTI JOIN stage_batch USING (plan_id)
UNION ALL
SELECT *, 11 FROM stage_batch
