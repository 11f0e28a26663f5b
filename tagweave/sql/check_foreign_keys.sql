SELECT DISTINCT * FROM (
    SELECT 'accounts' AS child_table, 'role_id' AS fk_column, CAST(user_id AS VARCHAR) AS row_key, CAST(role_id AS BIGINT) AS missing_value
    FROM accounts WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM roles)
    UNION ALL
    SELECT 'account_interests', 'user_id', CAST(user_id AS VARCHAR) || ':' || CAST(category_id AS VARCHAR), user_id
    FROM account_interests WHERE user_id NOT IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'account_interests', 'category_id', CAST(user_id AS VARCHAR) || ':' || CAST(category_id AS VARCHAR), category_id
    FROM account_interests WHERE category_id NOT IN (SELECT category_id FROM interest_categories)
    UNION ALL
    SELECT 'photos', 'user_id', CAST(photo_id AS VARCHAR), user_id FROM photos WHERE user_id NOT IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'connections', 'user_id_1', CAST(user_id_1 AS VARCHAR) || ':' || CAST(user_id_2 AS VARCHAR), user_id_1
    FROM connections WHERE user_id_1 NOT IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'connections', 'user_id_2', CAST(user_id_1 AS VARCHAR) || ':' || CAST(user_id_2 AS VARCHAR), user_id_2
    FROM connections WHERE user_id_2 NOT IN (SELECT user_id FROM accounts)
)
