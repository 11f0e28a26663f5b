WITH v AS (SELECT user_id, username, email FROM accounts WHERE active),
e AS (
    SELECT DISTINCT i.user_id, c.name AS tag
    FROM account_interests i JOIN v USING (user_id) JOIN interest_categories c USING (category_id)
),
f AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS shared_count
    FROM e a JOIN e b ON a.tag = b.tag AND a.user_id <> b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT src, dst, shared_count FROM f
