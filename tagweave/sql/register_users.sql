WITH r AS (
    SELECT s.seq, s.email,
           s.email IN (SELECT email FROM accounts) AS taken,
           coalesce(regexp_matches(s.bio, '(?i)(^|[^\pL\pN_])(feo|fea|gordo|gorda|flaco|flaca|horrible|asqueroso|asquerosa)([^\pL\pN_]|$)'), false) AS banned
    FROM signup_requests s
),
f AS (SELECT r.*, min(seq) FILTER (WHERE NOT taken AND NOT banned) OVER (PARTITION BY email) AS first_seq FROM r),
d AS (
    SELECT f.*, CASE WHEN taken OR first_seq < seq THEN 'email_taken' WHEN banned THEN 'banned_words' ELSE 'accepted' END AS outcome
    FROM f
)
SELECT seq, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT max(user_id) FROM accounts)
            + sum(CASE WHEN outcome = 'accepted' THEN 1 ELSE 0 END) OVER (ORDER BY seq) END AS user_id
FROM d
