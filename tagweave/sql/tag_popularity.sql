WITH held AS (
    SELECT i.user_id, i.category_id, max(i.added_at) AS added_at
    FROM account_interests i JOIN accounts a ON a.user_id = i.user_id AND a.active
    GROUP BY 1, 2
),
named AS (
    SELECT c.category_id, c.name AS tag FROM interest_categories c WHERE c.name IS NOT NULL
),
rows AS (
    SELECT CAST(date_trunc('month', h.added_at) AS DATE) AS month, n.tag, h.user_id, CASE
        WHEN lower(n.tag) LIKE '%tecnolog%' OR lower(n.tag) LIKE '%program%' OR lower(n.tag) LIKE '%inteligencia%' OR lower(n.tag) LIKE '%ciber%' OR lower(n.tag) LIKE '%software%' THEN 'tech'
        WHEN lower(n.tag) LIKE '%música%' OR lower(n.tag) LIKE '%musica%' OR lower(n.tag) LIKE '%cine%' OR lower(n.tag) LIKE '%series%' THEN 'music'
        WHEN lower(n.tag) LIKE '%fitness%' OR lower(n.tag) LIKE '%deporte%' OR lower(n.tag) LIKE '%fútbol%' OR lower(n.tag) LIKE '%futbol%' OR lower(n.tag) LIKE '%yoga%' OR lower(n.tag) LIKE '%outdoor%' THEN 'active'
        WHEN lower(n.tag) LIKE '%fotograf%' OR lower(n.tag) LIKE '%arte%' OR lower(n.tag) LIKE '%diseño%' OR lower(n.tag) LIKE '%literatura%' THEN 'art'
        ELSE 'social' END AS tag_class
    FROM held h JOIN named n USING (category_id)
)
SELECT month, tag_class, tag, count(DISTINCT user_id) AS holders FROM rows GROUP BY 1, 2, 3
UNION ALL
SELECT month, tag_class, NULL AS tag, count(DISTINCT user_id) AS holders FROM rows GROUP BY 1, 2
