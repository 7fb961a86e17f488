-- uses: deposits
WITH schedules AS (
    SELECT plan_id, start_date, least(end_date, DATE '2025-07-01') AS last_day, name, step
    FROM savings_plan
    JOIN (VALUES ('daily', INTERVAL 1 DAY), ('weekly', INTERVAL 7 DAY), ('monthly', INTERVAL 1 MONTH))
        AS steps (name, step) ON name = lower(trim(frequency, ' '))
    WHERE deleted_at IS NULL AND start_date IS NOT NULL
),
numbered AS (SELECT *, unnest(range(last_day - start_date)) AS k FROM schedules),
due AS (
    SELECT plan_id, (start_date + k * step)::DATE AS begins, (start_date + (k + 1) * step)::DATE AS ends
    FROM numbered
    WHERE ends <= last_day
),
settled AS (
    SELECT *, EXISTS (
        FROM deposits
        WHERE plan_id = due.plan_id AND txn_timestamp::DATE >= begins AND txn_timestamp::DATE < ends
    ) AS is_paid
    FROM due
)
SELECT
    plan_id,
    name AS frequency,
    count(begins) AS due_count,
    count(*) FILTER (is_paid) AS paid_count,
    min(begins) FILTER (NOT is_paid) AS first_missed_date
FROM schedules LEFT JOIN settled USING (plan_id)
GROUP BY ALL
