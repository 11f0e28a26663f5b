WITH owned AS (
  SELECT user_id, 'accounts' AS table_name FROM accounts
  UNION ALL SELECT user_id, 'account_interests' FROM account_interests
  UNION ALL SELECT user_id, 'photos' FROM photos
  UNION ALL SELECT user_id_1, 'connections' FROM connections
  UNION ALL SELECT user_id_2, 'connections' FROM connections WHERE user_id_1 <> user_id_2
  UNION ALL SELECT user_id, 'activity_log' FROM (SELECT DISTINCT ON (id, ts) * FROM activity_log)
  UNION ALL SELECT user_id, 'connection_log' FROM (SELECT DISTINCT ON (id, ts) * FROM connection_log)
  UNION ALL SELECT user_id, 'auth_attempts' FROM auth_attempts JOIN accounts USING (email)
  UNION ALL SELECT user_id, 'profile_changes' FROM profile_changes
  UNION ALL SELECT user_id, 'change_requests' FROM change_requests
)
SELECT user_id, table_name, count(*) FROM owned WHERE user_id IN (SELECT user_id FROM accounts) GROUP BY ALL
