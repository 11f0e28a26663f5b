SELECT count(*) AS users FROM accounts a
WHERE a.active AND EXISTS (
    SELECT 1 FROM account_interests i JOIN interest_categories c USING (category_id) WHERE i.user_id = a.user_id)
