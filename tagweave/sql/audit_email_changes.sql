SELECT seq, user_id, old.email AS old_email, new.email AS new_email, ts AT TIME ZONE 'UTC' AS changed_at
FROM profile_changes
WHERE old.email IS DISTINCT FROM new.email
