WITH audited AS (
    SELECT * FROM profile_changes
    WHERE actor_id IS NOT NULL AND actor_id <> 0 AND actor_id <> user_id
      AND actor_id IN (SELECT user_id FROM accounts WHERE role_id = 3)
),
fields AS (
    SELECT seq, 'nombre' AS field, actor_id, user_id, old.name AS o, new.name AS n, ts FROM audited
    UNION ALL SELECT seq, 'email', actor_id, user_id, old.email, new.email, ts FROM audited
    UNION ALL SELECT seq, 'bio', actor_id, user_id, old.bio, new.bio, ts FROM audited
    UNION ALL SELECT seq, 'rol_id', actor_id, user_id, CAST(old.role_id AS VARCHAR), CAST(new.role_id AS VARCHAR), ts FROM audited
    UNION ALL SELECT seq, 'activo', actor_id, user_id, CAST(old.active AS VARCHAR), CAST(new.active AS VARCHAR), ts FROM audited
)
SELECT seq, field, actor_id AS admin_user_id, user_id, o AS old_value, n AS new_value, ts AT TIME ZONE 'UTC' AS changed_at
FROM fields
WHERE o IS DISTINCT FROM n
