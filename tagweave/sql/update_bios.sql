SELECT r.seq, r.user_id,
       CASE WHEN a.active IS NULL OR NOT a.active THEN 'inactive_user'
            WHEN coalesce(regexp_matches(r.bio, '(?i)(^|[^\pL\pN_])(feo|fea|gordo|gorda|flaco|flaca|horrible|asqueroso|asquerosa)([^\pL\pN_]|$)'), false) THEN 'banned_words'
            ELSE 'applied' END AS outcome
FROM change_requests r LEFT JOIN accounts a USING (user_id)
WHERE r.kind = 'set_bio'
