SELECT a.user_id AS _id, a.username, a.email, coalesce(r.name, 'usuario') AS role,
       CAST((SELECT count(*) FROM photos p WHERE p.user_id = a.user_id) AS INTEGER) AS photo_count,
       CAST((SELECT count(*) FROM account_interests i JOIN interest_categories c USING (category_id)
             WHERE i.user_id = a.user_id) AS INTEGER) AS interest_count
FROM accounts a LEFT JOIN roles r USING (role_id)
