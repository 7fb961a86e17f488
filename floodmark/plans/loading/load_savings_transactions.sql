-- uses: raw_transactions, filter_rows_since
SELECT * FROM raw_transactions ANTI JOIN filter_rows_since USING (txn_id)
UNION ALL
SELECT *, 9 FROM filter_rows_since
