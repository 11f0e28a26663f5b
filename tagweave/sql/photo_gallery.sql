SELECT p.user_id, p.photo_id, p.url, p.caption, p.uploaded_at,
       CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.uploaded_at, p.photo_id) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY p.user_id) AS total,
       row_number() OVER (PARTITION BY p.user_id ORDER BY p.uploaded_at, p.photo_id) = 1 AS is_profile
FROM photos p
WHERE p.user_id IN (SELECT user_id FROM accounts)
