WITH v AS (SELECT user_id, username, email FROM accounts WHERE active),
e AS (
    SELECT DISTINCT i.user_id, c.name AS tag
    FROM account_interests i JOIN v USING (user_id) JOIN interest_categories c USING (category_id)
),
f AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS shared_count
    FROM e a JOIN e b ON a.tag = b.tag AND a.user_id <> b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 2
),
p AS (
    SELECT a.user_id, b.user_id AS candidate_id, list_sort(list(a.tag)) AS shared_tags, count(*) AS shared_count
    FROM e a JOIN e b ON a.tag = b.tag AND a.user_id <> b.user_id
    GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, candidate_id) AS rank FROM p),
ci AS (
    SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.candidate_id, v.username, v.email, r.shared_tags, r.shared_count
    FROM r JOIN v ON v.user_id = r.candidate_id WHERE r.rank <= 10
),
cards AS (
    SELECT *, CAST(least(40 + 15 * shared_count, 99) AS INTEGER) AS match_score,
           coalesce(nullif(username, ''), email) AS display_name
    FROM ci
)
SELECT user_id, rank, candidate_id, match_score,
       CASE WHEN match_score >= 75 THEN 'high' WHEN match_score >= 55 THEN 'mid' ELSE 'low' END AS match_class,
       display_name,
       CASE WHEN display_name IS NULL THEN '?'
            ELSE upper(array_to_string(list_transform(list_slice(string_split(display_name, ' '), 1, 2), lambda x: left(x, 1)), ''))
       END AS initials,
       shared_tags,
       list_transform(shared_tags, lambda t: CASE
    WHEN lower(t) LIKE '%tecnolog%' OR lower(t) LIKE '%program%' OR lower(t) LIKE '%inteligencia%' OR lower(t) LIKE '%ciber%' OR lower(t) LIKE '%software%' THEN 'tech'
    WHEN lower(t) LIKE '%música%' OR lower(t) LIKE '%musica%' OR lower(t) LIKE '%cine%' OR lower(t) LIKE '%series%' THEN 'music'
    WHEN lower(t) LIKE '%fitness%' OR lower(t) LIKE '%deporte%' OR lower(t) LIKE '%fútbol%' OR lower(t) LIKE '%futbol%' OR lower(t) LIKE '%yoga%' OR lower(t) LIKE '%outdoor%' THEN 'active'
    WHEN lower(t) LIKE '%fotograf%' OR lower(t) LIKE '%arte%' OR lower(t) LIKE '%diseño%' OR lower(t) LIKE '%literatura%' THEN 'art'
    ELSE 'social' END) AS shared_classes
FROM cards
