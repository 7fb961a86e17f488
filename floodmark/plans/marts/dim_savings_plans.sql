-- uses: stg_savings_plans
SELECT * FROM stg_savings_plans
