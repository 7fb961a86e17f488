-- uses: load_all_sources
SELECT
    'stopped' AS phase,
    dataset,
    if(dataset = 'users', merged, 0) AS merged,
    if(dataset = 'users', rows_after, rows_after - inserted) AS row_count,
    if(dataset = 'users', watermark_after, watermark_before) AS watermark
FROM load_all_sources
UNION ALL
SELECT 'resumed', dataset, if(dataset = 'users', 0, merged), rows_after, watermark_after
FROM load_all_sources
