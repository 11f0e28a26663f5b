SELECT id AS source_id, user_id, action, module, ip, detail, ts,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, TIMESTAMP '2025-01-01 00:00:00' AS migrated_at
FROM activity_log
