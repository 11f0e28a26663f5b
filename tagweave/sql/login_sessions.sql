WITH logins AS (
  SELECT DISTINCT ON (id, ts) id, ts, user_id, ip FROM connection_log
  WHERE user_id IS NOT NULL AND upper(trim(event_type)) = 'EXITOSA'
), actions AS (
  SELECT DISTINCT ON (id, ts) * FROM activity_log
), tied AS (
  SELECT l.id, l.ts, a.ts AS acted_at, CASE WHEN a.ip <> l.ip THEN a.ip END AS other_ip
  FROM actions a JOIN logins l ON l.user_id = a.user_id AND l.ts <= a.ts
  QUALIFY row_number() OVER (PARTITION BY a.id, a.ts ORDER BY l.ts DESC, l.id DESC) = 1
)
SELECT l.id, l.ts, l.user_id, l.ip, count(acted_at), max(acted_at), count(DISTINCT other_ip)
FROM logins l LEFT JOIN tied t ON t.id = l.id AND t.ts = l.ts AND acted_at < l.ts + INTERVAL 24 HOUR
GROUP BY ALL
