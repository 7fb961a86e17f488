-- uses: stg_users
SELECT * FROM stg_users
