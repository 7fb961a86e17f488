SELECT
    calendar_day, product_type,
    count(*) AS open_count,
    count(*) FILTER (start_date = calendar_day) AS started_count,
    count(*) FILTER (end_date = calendar_day) AS ending_count,
    coalesce(sum(amount), 0) AS open_amount
FROM (
    SELECT
        *,
        unnest(generate_series(start_date, least(end_date, DATE '2025-06-30'), INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM savings_plan
    WHERE deleted_at IS NULL
)
GROUP BY ALL
