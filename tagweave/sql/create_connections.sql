WITH r AS (
    SELECT seq,
           CASE WHEN user_id IS NOT NULL AND other_user_id IS NOT NULL THEN least(user_id, other_user_id) END AS user_id_1,
           CASE WHEN user_id IS NOT NULL AND other_user_id IS NOT NULL THEN greatest(user_id, other_user_id) END AS user_id_2
    FROM change_requests WHERE kind = 'connect'
),
s AS (
    SELECT r.*,
           user_id_1 IS NULL OR user_id_1 = user_id_2 AS invalid,
           user_id_1 NOT IN (SELECT user_id FROM accounts) OR user_id_2 NOT IN (SELECT user_id FROM accounts) AS unknown,
           EXISTS (SELECT 1 FROM connections c WHERE c.user_id_1 = r.user_id_1 AND c.user_id_2 = r.user_id_2) AS stored
    FROM r
),
t AS (
    SELECT s.*, min(seq) FILTER (WHERE NOT invalid AND NOT unknown AND NOT stored)
                OVER (PARTITION BY user_id_1, user_id_2) AS first_seq
    FROM s
)
SELECT seq, user_id_1, user_id_2,
       CASE WHEN invalid THEN 'invalid_pair' WHEN unknown THEN 'unknown_user'
            WHEN stored OR seq > first_seq THEN 'exists' ELSE 'created' END AS outcome
FROM t
