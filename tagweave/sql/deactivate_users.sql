WITH r AS (
    SELECT d.seq, d.user_id, a.active,
           min(d.seq) FILTER (WHERE a.active) OVER (PARTITION BY d.user_id) AS first_seq
    FROM change_requests d LEFT JOIN accounts a USING (user_id)
    WHERE d.kind = 'deactivate'
)
SELECT seq, user_id,
       CASE WHEN active IS NULL THEN 'not_found'
            WHEN NOT active OR seq > first_seq THEN 'already_inactive'
            ELSE 'deactivated' END AS outcome
FROM r
