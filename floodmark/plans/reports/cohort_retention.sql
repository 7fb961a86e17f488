-- uses: deposits
WITH paid AS (
    SELECT
        customer_uid,
        date_trunc('month', txn_timestamp)::DATE AS paid_month,
        min(paid_month) OVER (PARTITION BY customer_uid) AS cohort_month
    FROM deposits JOIN savings_plan USING (plan_id)
    WHERE customer_uid IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_uid) AS cohort_size FROM paid GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, paid_month)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_uid) AS active_count,
    active_count / cohort_size AS retention
FROM paid JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
