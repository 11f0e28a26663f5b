SELECT email, user_id, username, active, role_id
FROM accounts
WHERE active AND email IN (SELECT email FROM auth_attempts)
