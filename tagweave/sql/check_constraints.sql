WITH v AS (
    SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, c AS column_name, r AS rule
    FROM accounts, (VALUES
        ('username', 'not_null'), ('email', 'not_null'), ('password_hash', 'not_null'),
        ('name', 'max_length'), ('username', 'max_length'), ('email', 'max_length'),
        ('password_hash', 'max_length'), ('sex', 'max_length'), ('email', 'check')) AS t(c, r)
    WHERE (c = 'username' AND r = 'not_null' AND username IS NULL)
       OR (c = 'email' AND r = 'not_null' AND email IS NULL)
       OR (c = 'password_hash' AND r = 'not_null' AND password_hash IS NULL)
       OR (c = 'name' AND r = 'max_length' AND length(name) > 100)
       OR (c = 'username' AND r = 'max_length' AND length(username) > 100)
       OR (c = 'email' AND r = 'max_length' AND length(email) > 255)
       OR (c = 'password_hash' AND r = 'max_length' AND length(password_hash) > 255)
       OR (c = 'sex' AND r = 'max_length' AND length(sex) > 20)
       OR (c = 'email' AND r = 'check' AND NOT contains(email, '@'))
    UNION ALL
    SELECT 'account_interests', CAST(user_id AS VARCHAR) || ':' || CAST(category_id AS VARCHAR), 'level', 'check'
    FROM account_interests WHERE level NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'interest_categories', CAST(category_id AS VARCHAR), c, r
    FROM interest_categories, (VALUES ('name', 'not_null'), ('name', 'max_length'), ('icon', 'max_length')) AS t(c, r)
    WHERE (r = 'not_null' AND name IS NULL) OR (c = 'name' AND r = 'max_length' AND length(name) > 100)
       OR (c = 'icon' AND length(icon) > 50)
    UNION ALL
    SELECT 'activity_log', CAST(id AS VARCHAR) || ':' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), c, r
    FROM activity_log, (VALUES ('action', 'not_null'), ('action', 'max_length'), ('module', 'max_length'), ('ip', 'max_length')) AS t(c, r)
    WHERE (r = 'not_null' AND action IS NULL) OR (c = 'action' AND r = 'max_length' AND length(action) > 100)
       OR (c = 'module' AND length(module) > 60) OR (c = 'ip' AND length(ip) > 45)
    UNION ALL
    SELECT 'connection_log', CAST(id AS VARCHAR) || ':' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), c, r
    FROM connection_log, (VALUES ('event_type', 'not_null'), ('event_type', 'max_length'), ('ip', 'not_null'),
                                 ('ip', 'max_length'), ('user_agent', 'max_length')) AS t(c, r)
    WHERE (c = 'event_type' AND r = 'not_null' AND event_type IS NULL)
       OR (c = 'event_type' AND r = 'max_length' AND length(event_type) > 30)
       OR (c = 'ip' AND r = 'not_null' AND ip IS NULL)
       OR (c = 'ip' AND r = 'max_length' AND length(ip) > 45)
       OR (c = 'user_agent' AND length(user_agent) > 255)
)
SELECT DISTINCT table_name, row_key, column_name, rule FROM v
