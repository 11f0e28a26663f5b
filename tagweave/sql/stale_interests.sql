WITH held AS (
    SELECT i.user_id, i.category_id, max(i.added_at) AS added_at
    FROM account_interests i JOIN accounts a ON a.user_id = i.user_id AND a.active
    GROUP BY 1, 2
),
tagged AS (
    SELECT h.user_id, h.added_at, c.name AS tag,
           h.added_at < (SELECT max(added_at) FROM account_interests) - INTERVAL 180 DAY AS stale
    FROM held h JOIN interest_categories c USING (category_id)
    WHERE c.name IS NOT NULL
)
SELECT user_id,
       count(*) FILTER (WHERE stale) AS stale_count,
       count(*) AS interest_count,
       min(added_at) FILTER (WHERE stale) AS oldest_added_at,
       list_sort(list_distinct(list(tag) FILTER (WHERE stale))) AS stale_tags
FROM tagged
GROUP BY user_id
HAVING count(*) FILTER (WHERE stale) > 0
