SELECT id, user_id, event_type, ip, user_agent, duration_ms, ts
FROM connection_log
WHERE ts BETWEEN TIMESTAMP '2023-06-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
