WITH RECURSIVE active AS (
  SELECT user_id FROM accounts WHERE active
), links AS (
  SELECT user_id_1 AS a, user_id_2 AS b FROM connections UNION SELECT user_id_2, user_id_1 FROM connections
), reached(user_id, other) AS (
  SELECT user_id, user_id FROM active
  UNION
  SELECT r.user_id, b FROM reached r JOIN links ON a = other JOIN active ON active.user_id = b
)
SELECT user_id, min(other), count(*) FROM reached GROUP BY user_id
