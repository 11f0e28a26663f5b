SELECT user_id, name, username, email, bio, created_at, role_id, birth_date, sex
FROM accounts
WHERE active AND user_id IN (SELECT user_id FROM change_requests WHERE user_id IS NOT NULL)
