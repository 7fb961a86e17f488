-- uses: raw_plans, high_watermark
SELECT
    plan_id,
    CASE
        WHEN r.plan_id IS NULL THEN 'only_in_source'
        WHEN s.plan_id IS NULL THEN 'only_in_raw'
        ELSE 'values_differ'
    END AS difference,
    CASE WHEN difference = 'values_differ' THEN concat_ws(
        ',',
        if(s.product_type IS DISTINCT FROM r.product_type, 'product_type', NULL),
        if(s.customer_uid IS DISTINCT FROM r.customer_uid, 'customer_uid', NULL),
        if(s.amount IS DISTINCT FROM r.amount, 'amount', NULL),
        if(s.frequency IS DISTINCT FROM r.frequency, 'frequency', NULL),
        if(s.start_date IS DISTINCT FROM r.start_date, 'start_date', NULL),
        if(s.end_date IS DISTINCT FROM r.end_date, 'end_date', NULL),
        if(s.status IS DISTINCT FROM r.status, 'status', NULL),
        if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
        if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL),
        if(s.deleted_at IS DISTINCT FROM r.deleted_at, 'deleted_at', NULL)
    ) END AS differing_columns,
    (s.updated_at > (SELECT watermark FROM high_watermark WHERE dataset = 'savings_plan')) IS TRUE
    AS next_load_fixes
FROM savings_plan AS s FULL JOIN raw_plans AS r USING (plan_id)
WHERE differing_columns IS DISTINCT FROM ''
