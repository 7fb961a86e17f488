-- A load takes everything after its watermark, so the next watermark is the greatest stamp so far.
-- uses: raw_transactions, high_watermark
WITH runs AS (SELECT run_no::INT AS run_no FROM range(1, 6) AS numbers (run_no)),
seen AS (
    SELECT run_no, txn_id, updated_at
    FROM (SELECT * FROM transaction_changes UNION ALL BY NAME SELECT * FROM savings_transaction)
    JOIN runs ON change_id IS NULL OR run_no = 5
        OR committed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_days(7 * (run_no - 1))
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, txn_id ORDER BY committed_at DESC NULLS LAST, change_id DESC
    ) = 1
),
marks AS (
    SELECT run_no, greatest(
        (SELECT watermark FROM high_watermark WHERE dataset = 'savings_transaction'),
        (SELECT max(updated_at) FROM seen WHERE seen.run_no < runs.run_no)
    ) AS watermark
    FROM runs
),
upserts AS (
    SELECT run_no AS loaded_in, txn_id, updated_at
    FROM seen JOIN marks USING (run_no)
    WHERE updated_at > watermark
    UNION ALL SELECT 0, txn_id, updated_at FROM raw_transactions
),
stored AS (
    SELECT
        run_no, txn_id, min(loaded_in) AS first_load, max(loaded_in) AS last_load,
        arg_max_null(updated_at, loaded_in) AS stamp
    FROM upserts JOIN runs ON loaded_in <= run_no
    GROUP BY run_no, txn_id
),
outcomes AS (
    SELECT run_no, first_load, last_load, seen.txn_id IS NOT NULL
        AND (stored.txn_id IS NULL OR stamp IS DISTINCT FROM updated_at) AS is_missed
    FROM stored FULL JOIN seen USING (run_no, txn_id)
)
SELECT
    run_no,
    watermark,
    count(*) FILTER (first_load = run_no) AS inserted,
    count(*) FILTER (first_load < run_no AND last_load = run_no) AS updated,
    count(first_load) AS rows_after,
    count(*) FILTER (is_missed) AS missed
FROM marks LEFT JOIN outcomes USING (run_no)
GROUP BY run_no, watermark
