-- uses: raw_users, pending_users
SELECT * FROM raw_users ANTI JOIN pending_users USING (user_id)
UNION ALL
SELECT * FROM pending_users
