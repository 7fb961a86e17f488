-- uses: load_all_sources
SELECT 1 AS run_no, dataset, watermark_before AS watermark, merged, rows_after, merged > 0 AS wrote
FROM load_all_sources
UNION ALL
SELECT 2, dataset, watermark_after, 0, rows_after, false FROM load_all_sources
