WITH r AS (
    SELECT q.seq, q.user_id, q.category_id, q.level, coalesce(a.active, false) AS active,
           (SELECT count(*) FROM account_interests i WHERE i.user_id = q.user_id) AS stored,
           EXISTS (SELECT 1 FROM account_interests i WHERE i.user_id = q.user_id AND i.category_id = q.category_id) AS stored_pair,
           coalesce(q.category_id IN (SELECT category_id FROM interest_categories), false) AS known_category,
           q.level IS NULL OR q.level BETWEEN 1 AND 5 AS level_ok
    FROM change_requests q LEFT JOIN accounts a USING (user_id)
    WHERE q.kind = 'add_interest'
),
e AS (
    SELECT r.*, active AND level_ok AND known_category AND NOT stored_pair AS eligible FROM r
),
f AS (
    SELECT e.*, min(seq) FILTER (WHERE eligible) OVER (PARTITION BY user_id, category_id) AS first_seq FROM e
),
c AS (
    SELECT f.*, coalesce(sum(CASE WHEN eligible AND seq = first_seq THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM f
),
d AS (
    SELECT c.*, CASE WHEN NOT active THEN 'inactive_user' WHEN before >= 15 - stored THEN 'over_quota'
                     WHEN NOT level_ok THEN 'bad_level' WHEN stored_pair OR first_seq < seq THEN 'duplicate'
                     WHEN NOT known_category THEN 'unknown_category' END AS reason
    FROM c
)
SELECT seq, user_id, category_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN CAST(coalesce(level, 1) AS SMALLINT) END AS level
FROM d
