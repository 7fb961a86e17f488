-- uses: dim_users, fct_transactions, build_marts
WITH cells AS (
    SELECT 'dim_users' AS model, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_users)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_savings_plans', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_savings_plans)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fct_transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_transactions)
    UNPIVOT (cell FOR column_name IN (*))
),
counted AS (SELECT model, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
listed AS (
    SELECT model, unnest(string_split(column_names, ',')) AS column_name, row_count
    FROM build_marts
    WHERE "materialized" = 'table'
),
typed AS (
    SELECT *, NOT regexp_matches(column_name, '^(amount|rate)$|_(at|date|timestamp)$') AS is_text
    FROM listed
)
SELECT
    model, column_name, row_count,
    (row_count - coalesce(sum(n), 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n), 0) AS top_count,
    if(is_text, coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
    if(is_text, coalesce(max(length(cell)), 0), NULL)::INT AS max_length
FROM typed LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, row_count, is_text
