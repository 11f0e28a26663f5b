WITH page AS (
    SELECT row_number() OVER (ORDER BY created_at DESC, user_id) AS position, user_id, username, email, created_at
    FROM accounts WHERE active
    QUALIFY position > 0 AND position <= 20
)
SELECT position, user_id, username, email, created_at, count(*) OVER () AS total FROM page
