-- uses: raw_stamps
SELECT
    dataset,
    coalesce(max(stamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark,
    max(stamp) IS NULL AS is_initial
FROM (VALUES ('users'), ('savings_transaction'), ('savings_plan')) AS datasets (dataset)
LEFT JOIN raw_stamps USING (dataset)
GROUP BY dataset
