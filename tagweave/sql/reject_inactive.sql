SELECT r.seq, r.kind, r.user_id,
       a.active IS NOT NULL AND a.active AS accepted,
       CASE WHEN a.active IS NULL THEN 'unknown_user' WHEN NOT a.active THEN 'inactive_user' END AS reason
FROM change_requests r LEFT JOIN accounts a USING (user_id)
WHERE r.kind IN ('add_photo', 'add_interest')
