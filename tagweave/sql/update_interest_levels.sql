SELECT r.seq, r.user_id, r.category_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM account_interests i WHERE i.user_id = r.user_id AND i.category_id = r.category_id)
                 THEN 'not_found'
            WHEN r.level IS NOT NULL AND r.level NOT BETWEEN 1 AND 5 THEN 'bad_level'
            ELSE 'applied' END AS outcome
FROM change_requests r WHERE r.kind = 'set_level'
