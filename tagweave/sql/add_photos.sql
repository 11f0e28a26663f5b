WITH r AS (
    SELECT q.seq, q.user_id, q.url, q.ts, coalesce(a.active, false) AS active,
           (SELECT count(*) FROM photos p WHERE p.user_id = q.user_id) AS stored
    FROM change_requests q LEFT JOIN accounts a USING (user_id)
    WHERE q.kind = 'add_photo'
),
c AS (
    SELECT r.*, coalesce(sum(CASE WHEN active AND url IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM r
),
d AS (
    SELECT c.*, CASE WHEN NOT active THEN 'inactive_user' WHEN before >= 6 - stored THEN 'over_quota'
                     WHEN url IS NULL THEN 'not_null' END AS reason
    FROM c
)
SELECT seq, user_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(photo_id), 0) FROM photos)
            + sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY seq) END AS photo_id
FROM d
