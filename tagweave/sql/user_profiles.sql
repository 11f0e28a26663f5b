WITH first_photo AS (
    SELECT user_id, url FROM (
        SELECT user_id, url, row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at, photo_id) AS n FROM photos
    ) WHERE n = 1
)
SELECT a.user_id, a.username, a.email, a.bio, a.role_id, p.url AS profile_photo_url
FROM accounts a LEFT JOIN first_photo p USING (user_id)
WHERE a.active
